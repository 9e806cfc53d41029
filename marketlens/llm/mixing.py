"""Mix sources to target weights.

Words are counted per source, every source gets a share of the word budget by
its weight (never more than ``max_repeats`` times its own size), and each
document is taken ``floor(rate)`` times plus once more with the probability
that the fraction of the rate gives, drawn from a hash of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import scratch_path

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words in a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(totals: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give sources the ``weights`` in turn, in code point order with null last.

    ``totals`` has one row per source, so one task can order it.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return totals.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int")))


def source_targets(totals: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Words to take from each source.

    ``totals`` has ``source``, ``source_size`` and ``weight``, one row per
    source.  The budget is ``budget`` times all words.  A source whose share
    would pass ``max_repeats`` times its size stops there and the excess goes
    to the others by weight, until none is above.  That end point is
    ``min(cap, level * weight)`` with one common level: the highest level that
    any prefix of the sources, ordered by cap over weight, would need if
    exactly that prefix were capped.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    needed = (F.sum("source_size").over(every) * F.lit(float(budget)) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onwards)
    return (
        totals.withColumn("needed", needed)
        .withColumn("target", F.least(cap, F.greatest(F.lit(0.0), F.max("needed").over(every)) * F.col("weight")))
        .select("source", "source_size", "weight", "target")
    )


def mixing_plan(
    docs: DataFrame,
    budget: float = 1.5,
    max_repeats: float = 2.0,
    weights: tuple[float, ...] = (3, 1, 2),
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Each row of ``docs`` as struct ``row`` with its size and the copies to take.

    Columns: ``row``, ``size``, ``source_size``, ``target``, ``copies``.
    The draw depends only on the seed, the id and the text, so reruns agree
    and rows that repeat both get the same number of copies.  Documents
    without words have size 0; a source without words has target 0 and no
    copies are taken.  A null source is a source of its own.  An empty table
    gives an empty plan.
    """
    sized = docs.select(
        F.struct("*").alias("row"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw"),
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    folder = scratch_path(docs.sparkSession, "source-targets")
    source_targets(cyclic_weights(totals, weights), budget, max_repeats).write.parquet(folder)
    # Read back, so that Spark knows the table's size and broadcasts it only if it is small.
    targets = docs.sparkSession.read.parquet(folder).withColumnRenamed("source", "from_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    return sized.join(targets, F.col("source").eqNullSafe(F.col("from_source"))).select(
        "row",
        "size",
        "source_size",
        "target",
        (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).alias("copies"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the plan takes it."""
    plan = mixing_plan(docs, **options)
    return plan.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
