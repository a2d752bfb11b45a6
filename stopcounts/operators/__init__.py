"""DataFrame -> DataFrame steps: standardise, enrich, aggregate, check quality."""
