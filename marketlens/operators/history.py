"""Versioned history ("SCD type 2") tables.

A history holds one row per entity and change day, with inclusive validity
dates: ``valid_from`` is the change day and ``valid_to`` the day before the
next version, or 9999-12-31 for the open version.  Within one change day
the latest change wins, later extract day on a tie.

Because the winner of a union equals the winner of the winners, merging a
day's extract into the stored versions of the keys it touches gives the
same table as loading every day at once, and rerunning a day changes
nothing.  The stored table keeps the winning change time and extract day
(``_change_time``, ``_dt``) so later merges can compare against them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import OPEN_END
from marketlens.operators.versions import latest_per_key


@dataclass(frozen=True)
class HistorySpec:
    """How one extract table becomes a history."""

    key: str
    columns: Sequence[str]
    modified: str | None = "modify_time"
    created: str = "create_time"
    row_filter: str | None = None

    def change_time(self) -> Column:
        if self.modified:
            return F.coalesce(F.col(self.modified), F.col(self.created))
        return F.col(self.created)


def _candidates(rows: DataFrame, spec: HistorySpec) -> DataFrame:
    """Extract rows in the stored shape: columns, change time, extract day, creation day."""
    if spec.row_filter is not None:
        rows = rows.where(spec.row_filter)
    cols = list(dict.fromkeys([spec.key, *spec.columns]))
    return rows.select(
        *cols,
        spec.change_time().alias("_change_time"),
        F.col("dt").alias("_dt"),
        F.to_date(F.col(spec.created)).alias("create_day"),
    )


def versions(candidates: DataFrame, spec: HistorySpec) -> DataFrame:
    """Per key and change day keep the winner, then chain validity dates."""
    c = candidates.withColumn("valid_from", F.to_date("_change_time"))
    c = c.repartition(spec.key)
    per_day = latest_per_key(c, [spec.key, "valid_from"], [F.col("_change_time").desc(), F.col("_dt").desc()])
    w = Window.partitionBy(spec.key).orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    return per_day.withColumn(
        "valid_to", F.coalesce(F.date_sub(nxt, 1), F.lit(OPEN_END).cast("date"))
    )


def build_history(extracts: DataFrame, spec: HistorySpec) -> DataFrame:
    """History from every extract day at once (the stored shape)."""
    return versions(_candidates(extracts, spec), spec)


def merge_day(history: DataFrame | None, day_extract: DataFrame, spec: HistorySpec) -> DataFrame:
    """Versions of the keys that ``day_extract`` touches, re-derived with the new rows.

    The result replaces the stored rows of those keys; untouched keys keep
    their stored rows.
    """
    new = _candidates(day_extract, spec)
    if history is None:
        return versions(new, spec)
    touched = new.select(spec.key).distinct()
    old = history.join(touched, spec.key, "left_semi").drop("valid_from", "valid_to")
    return versions(old.unionByName(new), spec)


def public_columns(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """The history as published: key, columns and validity dates."""
    cols = list(dict.fromkeys([spec.key, *spec.columns]))
    return history.select(*cols, "valid_from", "valid_to")


def as_of(history: DataFrame, day) -> DataFrame:
    """The version of each key valid on ``day`` (open versions when ``day`` is None)."""
    if day is None:
        return history.where(F.col("valid_to") == F.lit(OPEN_END).cast("date"))
    d = F.lit(day).cast("date")
    return history.where((F.col("valid_from") <= d) & (F.col("valid_to") >= d))
