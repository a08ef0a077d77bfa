"""End-to-end jobs.  Each query function takes (spark, base_dir, ...) where
``base_dir`` is the folder holding the Parquet tables, and returns a
DataFrame; functions named ``run_*`` also write their result tables."""
