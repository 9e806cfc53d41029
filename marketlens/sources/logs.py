"""Reading archived tracking payloads back, one folder per arrival day.

The landing job writes text under ``<base>/arrival_day=<yyyy-MM-dd>/``.  A
nightly job reads the days it needs; a day with no folder is skipped, not an
error, so a quiet day or a late collector does not fail the run.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.sinks import path_exists

LANDED_SCHEMA = T.StructType([T.StructField("arrival_day", T.DateType()), T.StructField("payload", T.StringType())])


def read_landed_days(spark: SparkSession, base: str, days: Iterable[_dt.date]) -> DataFrame:
    """Payloads that arrived on ``days``; missing day folders are skipped."""
    folders = [(d, f"{base.rstrip('/')}/arrival_day={d.isoformat()}") for d in days]
    present = [(d, p) for d, p in folders if path_exists(spark, p)]
    if not present:
        return spark.createDataFrame([], LANDED_SCHEMA)
    frames = [
        spark.read.text(p).select(F.lit(d).cast("date").alias("arrival_day"), F.col("value").alias("payload"))
        for d, p in present
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
