"""Whole jobs: each public function takes ``(spark, table_dir)`` and returns a DataFrame."""
