"""The silver layer: typed Parquet datasets and the jobs that keep them up to date."""
