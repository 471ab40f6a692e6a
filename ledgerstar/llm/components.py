"""Connected components of a stored graph, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.session import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is linked with, directly or through others.

    ``links`` has columns ``a`` and ``b``; ids without a link are not returned.  In each round
    every id takes the smallest label around it and then that label's own label, so paths
    shorten by half or more.  Rounds end when no label changes.  Labels are stored after each
    round, which also cuts the lineage.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct()
    both = materialize(spark, both, "links")
    labels = materialize(spark, both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")), "labels")
    while True:
        around = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(around, labels.id == around.a).select("id", F.least("component", "near").alias("next"), "component")
        ends = labels.select(F.col("id").alias("next"), F.col("component").alias("end"))
        after = materialize(
            spark,
            nearer.join(ends, "next").select("id", F.least("next", "end").alias("component"), (F.least("next", "end") != F.col("component")).alias("changed")),
            "labels",
        )
        labels = after.select("id", "component")
        if after.where("changed").isEmpty():
            return labels
