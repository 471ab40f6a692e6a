from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerstar.llm.mixing import mix_sources, poisson


def test_counts_follow_the_poisson_distribution(spark):
    for mean in (0.3, 3.0, 200.0):
        drawn = spark.range(20_000).withColumn("mean", F.lit(mean)).select(poisson("mean", 5, "id").alias("n"))
        got = drawn.agg(F.avg("n"), F.var_pop("n"), F.avg((F.col("n") == 0).cast("int"))).first()
        assert abs(got[0] - mean) < 5 * math.sqrt(mean / 20_000)
        assert abs(got[1] / mean - 1) < 0.1
        assert abs(got[2] - math.exp(-mean)) < 0.02


def test_sources_reach_their_weights(spark, rows):
    docs = spark.range(9000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 9 == 0, "small").when(F.col("id") % 9 > 1, "large").alias("source"),
        F.lit(7).alias("copy"),
    )
    mixed = mix_sources(spark, docs, {"small": 1, "large": 1, None: 2})
    assert mixed.columns == ["doc_id", "source", "copy"]
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(n["small"] - 2250) < 250 and abs(n["large"] - 2250) < 250 and abs(n[None] - 4500) < 350
    repeats = mixed.groupBy("doc_id").agg(F.max("copy").alias("last"), F.count("*").alias("n"), F.countDistinct("copy").alias("d"))
    assert repeats.where("last != n or d != n").isEmpty()


def test_unnamed_sources_and_empty_tables_give_nothing(spark, rows):
    docs = rows("doc_id long, source string", (1, "a"), (2, "b"))
    assert mix_sources(spark, docs, {"c": 1.0}).count() == 0
    assert mix_sources(spark, docs.limit(0)).count() == 0


def test_runs_agree(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"))
    once, again = (mix_sources(spark, docs).collect() for _ in range(2))
    assert sorted(once) == sorted(again) and [r.doc_id for r in once] != sorted(r.doc_id for r in once)
