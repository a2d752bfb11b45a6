"""Writers: Parquet tables, GeoParquet, GeoJSON, zipped shapefiles and release CSV."""
