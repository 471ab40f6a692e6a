"""Judge addresses by host rules and, where no rule fits, by a trained model.

The model is a logistic regression on hashed character n-grams of host and path.  It learns
from a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end, with its leading slash."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + F.lit(3), F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``, or null.

    A rule is (``host/path``, verdict).  It fits its host and all subdomains of it wherever the
    address's path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def character_ngrams(host: Column, path: Column, sizes: Sequence[int] = (3, 4, 5)) -> Column:
    """Distinct character n-grams, those of the host marked apart from those of the path."""

    def grams(text: Column, mark: str) -> Column:
        at = lambda chars, i: F.coalesce(F.get(chars, i), F.lit(""))
        starts = lambda chars, n: F.sequence(F.lit(0), F.greatest(F.size(chars) - n, F.lit(0)))
        of_size = lambda chars, n: F.transform(starts(chars, n), lambda i: F.concat(F.lit(mark), *(at(chars, i + k) for k in range(n))))
        # The text is cut into characters once: substring would count from its start each time.
        return F.flatten(F.transform(F.array(F.split(text, "")), lambda chars: F.concat(*(of_size(chars, n) for n in sizes))))

    edges = F.concat(F.lit("^"), host, F.lit("$")), F.concat(path, F.lit("$"))
    return F.array_distinct(F.concat(*(grams(text, mark) for text, mark in zip(edges, "hp"))))


def bounded_sample(labelled: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled addresses, chosen by hash and so alike in every run."""
    return labelled.select("url", F.col("blocked").cast("double").alias("blocked")).distinct().orderBy(
        F.xxhash64("url"), "url", "blocked"
    ).limit(max_rows)


def filter_urls(
    spark: SparkSession,
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    labelled: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    max_labelled: int = 20_000,
    features: int = 1 << 15,
    threshold: float = 0.5,
) -> DataFrame:
    """One row per row of ``pages``: ``id_col``, ``host``, ``path``, ``rule``, ``verdict``, ``score``.

    ``labelled`` (``url``, ``blocked`` 0 or 1) trains the model on at most ``max_labelled`` of
    its rows.  Without it, the addresses that a rule decides serve as the labelled table.
    ``score`` is the model's probability that an address should be blocked; it decides only
    where ``rule`` is null.  Addresses that are null or have no scheme have an empty host and
    path, and are scored as such.  With no labelled row at all the score is 0 and the verdict
    ``allow``.  Other columns of ``pages`` are ignored; repeated rows are judged and returned as
    often as they occur.  Addresses are read whole, in time that grows with their length.
    """
    url = F.col(url_col)
    parsed = pages.select(F.col(id_col), url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    judged = parsed.withColumn("decided", matching_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        labelled = judged.where("decided is not null").select("url", (F.col("decided.verdict") == "block").alias("blocked"))
    sample = materialize(spark, bounded_sample(labelled.where("url is not null and blocked is not null"), max_labelled), "labelled-urls")
    ngrams = lambda df: df.withColumn("ngrams", character_ngrams(F.col("host"), F.col("path")))
    if sample.isEmpty():
        scored = judged.withColumn("score", F.lit(0.0))
    else:
        model = Pipeline(
            stages=[
                HashingTF(inputCol="ngrams", outputCol="features", numFeatures=features, binary=True),
                LogisticRegression(labelCol="blocked", regParam=1e-3, maxIter=50, standardization=False),
            ]
        ).fit(ngrams(sample.select("blocked", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))))
        scored = model.transform(ngrams(judged)).withColumn("score", vector_to_array("probability")[1])
    return scored.select(
        id_col,
        "host",
        "path",
        F.col("decided.rule").alias("rule"),
        F.coalesce("decided.verdict", F.when(F.col("score") >= threshold, "block").otherwise("allow")).alias("verdict"),
        "score",
    )
