"""The operators with production parameters over whole stored tables.

Each job takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.decontamination import find_benchmark_passages
from ledgerstar.llm.embedding_dedup import near_vector_groups
from ledgerstar.llm.labelled_urls import labelled_urls
from ledgerstar.llm.license_scan import scan_licenses
from ledgerstar.llm.line_dedup import remove_shared_lines
from ledgerstar.llm.mixing import mix_sources
from ledgerstar.llm.near_dedup import near_duplicate_groups
from ledgerstar.llm.quality import score_quality, train as train_quality
from ledgerstar.llm.substring_dedup import remove_repeated_text
from ledgerstar.llm.toxicity import held_out, score_toxicity, train
from ledgerstar.llm.url_filter import filter_urls
from ledgerstar.llm.warc import archive_folder, read_archives, write_archives

#: Documents that score at least this count as toxic.
TOXIC_SCORE = 0.7

#: Documents that score at least this count as good.
GOOD_SCORE = 0.5

#: Addresses that are settled without the model.
URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of every document: places of the fixed phrases, and all labels found."""
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    phrases = F.filter("matches", lambda m: m["phrase"])
    return (
        scan_licenses(read(spark, folder, "documents"))
        .withColumn("phrases", phrases)
        .select(
            "doc_id",
            "n_words",
            F.size("phrases").cast("long").alias("n_base"),
            F.array_min(F.transform("phrases", lambda m: m["first"])).cast("long").alias("first_word"),
            F.array_max(F.transform("phrases", lambda m: m["first"])).cast("long").alias("last_word"),
            labels(F.col("phrases")).alias("base_labels"),
            labels(F.concat("phrases", "detections")).alias("labels"),
            F.coalesce(F.array_max(F.transform("detections", lambda m: m["confidence"])), F.lit(0.0)).alias("score"),
        )
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    return filter_urls(spark, read(spark, folder, "pages"), URL_RULES, labelled_urls(spark))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated so that small sources weigh more than their size, in random order."""
    return mix_sources(spark, read(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of ten words taken from benchmark items."""
    found = find_benchmark_passages(spark, read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is kept from training."""
    docs = read(spark, folder, "documents")
    machine = train(docs, read(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, machine).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the documents is kept from training."""
    docs = read(spark, folder, "documents")
    trees = train_quality(docs, read(spark, folder, "labels").where(~held_out()))
    return score_quality(docs, trees).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the boilerplate lines that many sources share."""
    return remove_shared_lines(spark, read(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to, and whether it stays."""
    return near_duplicate_groups(spark, read(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-equal embeddings."""
    return near_vector_groups(spark, read(spark, folder, "embeddings"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    return remove_repeated_text(spark, read(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then list all records as they are read back."""
    archives = write_archives(spark, read(spark, folder, "pages"), archive_folder(spark))
    return read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
