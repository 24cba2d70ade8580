"""Define, build, store and maintain indexes backed by Parquet tables."""
