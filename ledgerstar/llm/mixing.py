"""Mix sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is its source's
repetition rate.  The number comes from inverting the distribution at a hash of the
document's id, so it needs no state, no order and no exchange between tasks, and a task that
runs again gives the same copies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.session import materialize

#: Means above this are split into equal parts, whose draws add up, so exp(-mean) stays exact.
LARGEST_PART = 64.0


def hashed_uniform(*keys: Column) -> Column:
    """A number in (0, 1) that depends on the keys alone, on a grid of 2**52 values."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12).cast("double") + 0.5) / float(1 << 52)


def poisson(mean: str, seed: int, key: str) -> Column:
    """Invert the Poisson distribution with mean ``mean`` at the hash of column ``key``.

    Walks up the distribution function until it passes the hashed number.  At a mean of at most
    ``LARGEST_PART``, the terms beyond 40 + 4 * mean are smaller than that number's grid.
    """
    parts = f"cast(greatest(1, ceil({mean} / {LARGEST_PART})) as int)"
    return F.expr(f"""
        aggregate(
          transform(sequence(1, {parts}), part ->
            aggregate(
              sequence(1, cast(40 + 4 * {mean} / {parts} as int)),
              struct(0 as drawn, exp(-{mean} / {parts}) as term, exp(-{mean} / {parts}) as total),
              (s, k) -> struct(
                if(s.total < (shiftrightunsigned(xxhash64({key}, {seed}, part), 12) + 0.5D) / {float(1 << 52)}D, k, s.drawn) as drawn,
                s.term * {mean} / {parts} / k as term,
                s.total + s.term * {mean} / {parts} / k as total),
              s -> s.drawn)),
          0L, (a, n) -> a + n)
    """)


def repetition_rates(
    docs: DataFrame, weights: Mapping[str | None, float] | None, temperature: float, source_col: str
) -> DataFrame:
    """``source``, ``n_docs`` and ``rate``: how often each document of a source should occur.

    Rates keep the expected number of documents equal to the number given.
    """
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n_docs"))
    if weights is None:
        weight = F.pow(F.col("n_docs").cast("double"), F.lit(temperature))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), float(value)).otherwise(weight)
    totals = counts.select("*", weight.alias("weight"))
    whole = totals.agg(F.sum("n_docs").alias("all_docs"), F.sum("weight").alias("all_weight"))
    share = F.coalesce(F.try_divide(F.col("weight"), F.col("all_weight")), F.lit(0.0))
    return totals.join(F.broadcast(whole)).select("source", "n_docs", (share * F.col("all_docs") / F.col("n_docs")).alias("rate"))


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 0.5,
    seed: int = 17,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """The columns of ``docs`` and ``copy`` (1, 2, ...), repeated to the target weights and shuffled.

    ``weights`` maps a source to its share of the result; sources it does not name get none.
    Without it, a source weighs its number of documents to the power ``temperature``: 1 keeps
    the given mix, 0 makes all sources equal.  Documents without a source form a source of
    their own (key None).  Documents with equal ids get equal numbers of copies.  A column
    ``copy`` in ``docs`` is replaced.  An empty table gives an empty table.
    """
    # A stored table: its size is known when the join is planned, so it is sent to all
    # executors only if it is small, and large documents otherwise move once by source.
    rates = materialize(spark, repetition_rates(docs, weights, temperature, source_col), "source-rates")
    rates = rates.select(F.col("source").alias("_of_source"), F.col("rate").alias("_rate"))
    kept = [c for c in docs.columns if c != "copy"]
    row = docs.select(F.struct(*kept).alias("_row"), F.col(id_col).alias("_id"), F.col(source_col).alias("_source"))
    copies = (
        row.join(rates, F.col("_source").eqNullSafe(F.col("_of_source")))
        .withColumn("_times", poisson("_rate", seed, "_id"))
        .where("_times > 0")
        .select("_row", "_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_times"))).alias("copy"))
        .withColumn("_place", F.xxhash64("_id", "copy", F.lit(seed + 1)))
    )
    # A hash decides both the partition and the place in it: a random order over all rows.
    return copies.repartition("_place").sortWithinPartitions("_place").select("_row.*", "copy")
