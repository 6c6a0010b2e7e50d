"""Table storage: Parquet directories written by Spark and committed through a small manifest."""
