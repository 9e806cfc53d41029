"""Preparation of training text for language models.

Each module holds one operator with its own interface; ``jobs`` applies them
to whole tables.  Operators take DataFrames and column names, keep work in
Spark tasks, and place working files only in the shared folder that
``spark.checkpoint.dir`` names.
"""
