"""End-to-end jobs; each takes ``(spark, base_dir)`` and returns a DataFrame."""
