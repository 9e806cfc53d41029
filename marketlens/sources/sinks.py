"""Sinks: partition-replacing Parquet writes and report tables.

Writes replace only the partitions present in the written frame
(``partitionOverwriteMode=dynamic``), so rerunning a day or a period
replaces its rows instead of appending them twice.  When the rows to write
are derived from the table being replaced, they are first materialised in a
staging folder, because Parquet cannot be overwritten while it is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from marketlens.session import scratch_path


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], sort_within: Sequence[str] = ()) -> None:
    """Replace exactly the partitions present in ``df`` under ``path``."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    # Rebalancing brings a partition's rows together but splits one that is too large for a task.
    out = df.hint("rebalance", *partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    out.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def replace_via_stage(df: DataFrame, name: str, write) -> None:
    """Stage ``df``, run ``write`` on the staged copy, then remove the staging folder.

    The staging folder is made here in this run, so removing it after the
    write has committed touches nothing else.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    write(spark.read.schema(df.schema).parquet(path))
    remove_own_path(spark, path)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).delete(p, True)


def write_report(df: DataFrame, path: str, period: str, period_label) -> str:
    """Store a report for one period, replacing that period's earlier rows; its folder is returned.

    The period's folder is written whole, so a report without rows clears it.
    """
    folder = f"{path}/period={period}/period_label={period_label}"
    df.write.mode("overwrite").parquet(folder)
    return folder


def write_measured_report(df: DataFrame, path: str, period: str, period_label, **measures: Column) -> tuple[str, dict]:
    """Store a report as ``write_report`` does; its folder and the named totals of its rows are returned.

    The totals are taken while the rows are written, so nothing is read back.
    """
    totals = Observation()
    measured = df.observe(totals, *[total.alias(name) for name, total in measures.items()])
    return write_report(measured, path, period, period_label), totals.get


def write_summary(df: DataFrame, path: str, day_col: str = "day", sort_col: str = "shop_id") -> None:
    """Store a daily summary partitioned by day and sorted by shop within each day."""
    overwrite_partitions(df, path, [day_col], sort_within=[sort_col])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file-system path exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_evolving(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a partitioned table whose partitions were written with different columns.

    With an explicit ``schema`` the current column set is read from every
    partition, old partitions giving null for columns added later and
    ignoring columns dropped since; without one, Parquet schemas are merged.
    """
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path)
