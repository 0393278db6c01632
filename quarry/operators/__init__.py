"""DataFrame-to-DataFrame operators: tables, rasters, clustering and classification."""
