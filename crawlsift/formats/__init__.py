"""Column functions for formats that native Spark expressions cannot parse, each backed by a small Python UDF."""
