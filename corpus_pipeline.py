"""From crawled documents to a training mix, in five stages.

Each stage is a function of the session, the documents so far and the folder of the stored
tables.  It works on all documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.decontamination import find_benchmark_passages
from ledgerstar.llm.jobs import TOXIC_SCORE, read
from ledgerstar.llm.line_dedup import remove_shared_lines
from ledgerstar.llm.mixing import mix_sources
from ledgerstar.llm.near_dedup import near_duplicate_groups
from ledgerstar.llm.toxicity import score_toxicity, train
from ledgerstar.session import materialize


def keep(spark: SparkSession, docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``, which is stored so that its size is known."""
    return docs.join(materialize(spark, dropped.select("doc_id"), "dropped"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the factorization machine rejects go."""
    scores = score_toxicity(docs, train(docs, read(spark, folder, "labels")))
    return keep(spark, docs, scores.where(F.col("score") >= TOXIC_SCORE))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Boilerplate lines go, and documents of which nothing else is left."""
    cleaned = remove_shared_lines(spark, docs)
    emptied = (F.col("n_removed") > 0) & (F.trim(F.replace("text", F.lit("\n"), F.lit(" "))) == "")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return keep(spark, docs, near_duplicate_groups(spark, docs).where("not kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    found = find_benchmark_passages(spark, docs, read(spark, folder, "benchmark"))
    return keep(spark, docs, found.where(F.size("spans") > 0))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources reach their target weights, and documents a random order."""
    return mix_sources(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents; each stage's result is stored for the next."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, folder), name)
    return docs
