"""Remove boilerplate: lines that spread over many sites.

A HyperLogLog sketch for each distinct line counts its sites.  Sketches merge by aggregation,
so a line that a third of all documents hold is still counted in small pieces.  Where an
estimate is too near the threshold to decide, the line's sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.session import materialize

#: log2 of a sketch's registers: a standard error of about 1.04 / sqrt(1024), or 3.3 %.
SKETCH_BITS = 10

#: Estimates within this share of the threshold are counted exactly: six standard errors.
UNSURE = 0.2


def text_lines(docs: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """One row per line that is not blank: its two hashes, document, place and site."""
    line = F.trim("line")
    return (
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"), F.posexplode(F.split(text_col, "\n")).alias("place", "line"))
        .where(line != "")
        .select(F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2"), "id", "place", "site")
    )


def spread_lines(spark: SparkSession, lines: DataFrame, min_sites: int) -> DataFrame:
    """``h1``, ``h2`` of lines on at least ``min_sites`` sites, and their ``first`` occurrence."""
    spread = materialize(
        spark,
        lines.groupBy("h1", "h2")
        .agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"), F.min(F.struct("id", "place")).alias("first"))
        .select("h1", "h2", "first", F.hll_sketch_estimate("sketch").alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - UNSURE)),
        "spread-lines",
    )
    sure = F.col("sites") > min_sites * (1 + UNSURE)
    exact = (
        lines.join(spread.where(~sure).select("h1", "h2"), ["h1", "h2"], "left_semi")
        .select("h1", "h2", "site")
        .distinct()
        .groupBy("h1", "h2")
        .count()
        .where(F.col("count") >= min_sites)
    )
    return spread.where(sure).select("h1", "h2", "first").unionByName(
        spread.where(~sure).join(exact, ["h1", "h2"], "left_semi").select("h1", "h2", "first")
    )


def remove_shared_lines(
    spark: SparkSession,
    docs: DataFrame,
    min_sites: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """The rows of ``docs`` without boilerplate, and ``n_lines`` and ``n_removed``.

    A line, but for blanks around it, that occurs on at least ``min_sites`` distinct sites goes
    everywhere except at its first occurrence (the smallest id, then place), so no content is
    lost altogether.  Blank lines stay.  Documents without a site share one.  A null text stays
    null and has no lines; an empty one has one.  Ids must be unique and not null.  Columns
    ``n_lines`` and ``n_removed`` of ``docs`` are replaced.
    """
    lines = materialize(spark, text_lines(docs, id_col, text_col, site_col), "lines")
    shared = materialize(spark, spread_lines(spark, lines, min_sites), "shared-lines")
    removed = (
        lines.join(shared, ["h1", "h2"])
        .where((F.col("id") != F.col("first.id")) | (F.col("place") != F.col("first.place")))
        .groupBy("id")
        .agg(F.collect_set("place").alias("_places"))
        .withColumnRenamed("id", "_id")
    )
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    rows = docs.select(F.struct(*kept).alias("_row"), F.col(id_col).alias("_id"), F.split(text_col, "\n").alias("_lines"))
    # Removed lines grow with the corpus, so they are never sent to every executor.
    joined = rows.join(removed.hint("merge"), "_id", "left")
    text = F.when(F.col("_places").isNull(), F.col(f"_row.`{text_col}`")).otherwise(_without("_lines", "_places"))
    return joined.select(
        *(text.alias(c) if c == text_col else F.col(f"_row.`{c}`") for c in kept),
        F.coalesce(F.size("_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias("n_removed"),
    )


def _without(lines: str, places: str) -> Column:
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(places))
    return F.array_join(F.transform(kept, lambda i: F.get(F.col(lines), i)), "\n")
