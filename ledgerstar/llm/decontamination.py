"""Find passages of benchmark items in documents.

An item's windows are its runs of ten words.  A window can only occur where its rarest word
does: with containment of the whole window asked for, the necessary prefix, in order of
rarity, is one word.  Documents are therefore joined with windows on that word alone; the
word's place in the window and the text's length then bound where the window may stand, and
only there are all of its words compared.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.words import ASCII_LOWER, WORD_PATTERN, steps, word_hashes
from ledgerstar.session import materialize

WORD = re.compile(WORD_PATTERN)

#: Windows sent to every executor at once, about 1 kB each.  More windows go in further blocks.
BLOCK_WINDOWS = 100_000

HITS = "id long, n_words long, spans array<struct<first:long,end:long>>, windows array<long>"


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(ASCII_LOWER))


def item_windows(benchmark: DataFrame, width: int, item_col: str, text_col: str) -> DataFrame:
    """Each item's distinct windows (``words``, ``item``); a short item is one window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [
                (words[i : i + width], item)
                for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                if (words := words_of(text))
                for i in range(max(1, len(words) - width + 1))
            ]
            yield pa.record_batch([pa.array([p[k] for p in pairs], t) for k, t in enumerate((pa.list_(pa.string()), pa.string()))], ["words", "item"])

    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return items.mapInArrow(cut, "words array<string>, item string").distinct()


def document_frequencies(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """``word`` and ``n_docs`` for the words of the given windows, counted over all documents."""
    vocabulary = [r.word for r in windows.select(F.explode("words").alias("word")).distinct().collect()]
    hashes, _ = word_hashes(pa.array(vocabulary, pa.string()))
    order = np.argsort(hashes)
    known = hashes[order]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), dtype=np.int64)
        for batch in steps(batches, "text"):
            found, starts = word_hashes(batch.column("text"))
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            doc = np.repeat(np.arange(len(batch)), np.diff(starts))
            hit = known[at] == found
            total += np.bincount(np.unique(doc[hit] * len(known) + at[hit]) % len(known), minlength=len(known))
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array([vocabulary[order[i]] for i in some], pa.string()), pa.array(total[some])], ["word", "n"])

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n_docs"))


def find_windows(texts: DataFrame, windows: list, n_docs: dict[str, int]) -> DataFrame:
    """Join all texts with one block of windows on each window's rarest word."""
    by_prefix: dict[str, dict[tuple[int, int], dict[tuple[str, ...], int]]] = defaultdict(lambda: defaultdict(dict))
    for row in windows:
        place = min(range(len(row.words)), key=lambda i: (n_docs.get(row.words[i], 0), row.words[i], i))
        by_prefix[row.words[place]][place, len(row.words)][tuple(row.words)] = row.window
    prefixes = {word: dict(places) for word, places in by_prefix.items()}
    known = np.sort(np.append(word_hashes(pa.array(list(prefixes), pa.string()))[0], np.uint64(0)))
    shared = texts.sparkSession.sparkContext.broadcast((prefixes, known))

    def search(text: str) -> tuple[list[dict], list[int]]:
        prefixes, _ = shared.value
        words, spans, windows = words_of(text), [], set()
        for i, word in enumerate(words):
            for (place, length), candidates in prefixes.get(word, {}).items():
                first = i - place
                if 0 <= first <= len(words) - length and (window := candidates.get(tuple(words[first : first + length]))) is not None:
                    windows.add(window)
                    spans.append((first, first + length))
        return [{"first": a, "end": b} for a, b in merged(spans)], sorted(windows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, known = shared.value
        for batch in steps(batches, "text"):
            found, starts = word_hashes(batch.column("text"))
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            hits = np.concatenate([[0], np.cumsum(known[at] == found)])
            maybe = hits[starts[1:]] > hits[starts[:-1]]
            results = [search(batch.column("text")[i].as_py()) if yes else ([], []) for i, yes in enumerate(maybe.tolist())]
            yield pa.record_batch(
                [
                    batch.column("id"),
                    pa.array(np.diff(starts).astype(np.int64)),
                    pa.array([r[0] for r in results], pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                    pa.array([r[1] for r in results], pa.list_(pa.int64())),
                ],
                ["id", "n_words", "spans", "windows"],
            )

    return texts.mapInArrow(scan, HITS)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans that neither overlap nor touch."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((first, end))
    return out


def with_items(spark: SparkSession, found: DataFrame, named: DataFrame) -> DataFrame:
    """Replace the ``windows`` found in each text by the ids of the ``items`` that hold them.

    Texts that hold the same windows are answered once, so a passage that many texts share with many
    items does not give a row for each pair of them."""
    found = materialize(spark, found, "benchmark-hits")
    hits = found.where(F.size("windows") > 0)
    each = hits.select("windows").distinct().withColumn("window", F.explode("windows"))
    items = each.join(named, "window").groupBy("windows").agg(F.array_sort(F.collect_set("item")).alias("items"))
    none = F.array().cast("array<string>")
    listed = hits.join(items, "windows", "left").select("id", "n_words", "spans", F.coalesce("items", none).alias("items"))
    return listed.unionByName(found.where(F.size("windows") == 0).select("id", "n_words", "spans", none.alias("items")))


def find_benchmark_passages(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """One row per document: ``id_col``, ``n_words``, ``spans`` and ``items``.

    ``spans`` are the words (``first`` up to ``end``, merged) inside any occurrence of a window
    of ``width`` consecutive item words; ``items`` are the ids, as strings, of items with such
    an occurrence.  An item of fewer words is one window; null texts have no words.  Items with
    equal ids count as one; an item whose id is null marks words but is not listed.  Ids of
    documents must be unique integers.  Other columns are ignored.  The windows are searched
    for in blocks of about ``block_windows``, so a benchmark of any size fits.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pairs = materialize(spark, item_windows(benchmark, width, item_col, item_text_col), "item-windows")
    windows = materialize(spark, pairs.select("words").distinct().withColumn("window", F.monotonically_increasing_id()), "benchmark-windows")
    named = pairs.where("item is not null").join(windows, "words").select("window", "item")
    blocks = max(1, -(-windows.count() // block_windows))
    found = []
    for block in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block)
        rows = own.collect()
        n_docs = {r.word: r.n_docs for r in document_frequencies(texts, own).collect()} if rows else {}
        found.append(find_windows(texts, rows, n_docs))
    if len(found) == 1:
        return with_items(spark, found[0], named).withColumnRenamed("id", id_col)
    # Each block knows its own windows' spans; a document has one row per block here.
    union = found[0]
    for more in found[1:]:
        union = union.unionByName(more)
    together = union.groupBy("id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.flatten(F.collect_list("windows"))).alias("windows"),
    )
    together = together.withColumn("spans", F.expr(MERGE_SPANS))
    return with_items(spark, together, named).withColumnRenamed("id", id_col)


MERGE_SPANS = """
aggregate(spans, cast(array() as array<struct<first:bigint,end:bigint>>), (out, s) ->
  if(size(out) > 0 and s.first <= element_at(out, -1).end,
     concat(slice(out, 1, size(out) - 1), array(named_struct(
       'first', element_at(out, -1).first, 'end', greatest(element_at(out, -1).end, s.end)))),
     concat(out, array(s))))
"""
