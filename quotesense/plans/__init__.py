"""Runnable jobs: each takes ``(spark, data_dir)``, reads the stored tables from
``data_dir`` and returns the result as a DataFrame (lazily; nothing is
collected)."""
