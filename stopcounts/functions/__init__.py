"""Column expressions shared by the operators: keys, text, calendar, geometry."""
