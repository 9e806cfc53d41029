"""Column expressions shared by batch and streaming jobs.

Each business definition (channel, settled, money rounding, visitor, IP
number, region split, status labels) is written once here as a built-in
Spark expression, so it stays inside whole-stage code generation.
"""

from marketlens.functions import columns

__all__ = ["columns"]
