"""Runnable jobs: each function takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the input tables (``<table>.parquet``).
Report parameters (days, windows, top-n) are keyword arguments with the
defaults the nightly schedule uses for its report day.
"""
