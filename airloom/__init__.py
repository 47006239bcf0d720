"""Air-quality monitoring on Spark: ingest, clean, analyse and forecast sensor readings."""
