"""Side-by-side aggregates with merged keys.

Dashboards put several aggregates, each keyed by the same columns, on one
row.  Every side is aggregated first; the sides are then stacked, each with
nulls for the others' measures, and grouped once by the merged key.  That is
one shuffle of small rows for any number of sides, a null key is one group,
each key appears once and missing measures take their fill value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align_on_keys(frames: Sequence[DataFrame], keys: Sequence[str], fill: dict | None = None) -> DataFrame:
    """One row per key found in any frame, with the measures of all frames.

    Each frame has at most one row per key, and no two share a measure.
    """
    keys = list(keys)
    fill = fill or {}
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    measures = [c for c in stacked.columns if c not in keys]
    out = stacked.groupBy(*keys).agg(*[F.max(c).alias(c) for c in measures])
    types = dict(out.dtypes)
    return out.select(
        *[
            F.coalesce(F.col(c), F.lit(fill[c])).cast(types[c]).alias(c) if c in fill else F.col(c)
            for c in out.columns
        ]
    )
