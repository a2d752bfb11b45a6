"""Readers: table scans, agency CSV, Excel workbooks and GeoJSON."""
