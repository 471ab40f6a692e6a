"""Judge the quality of texts with gradient-boosted trees over document statistics.

Statistics are shares and averages of what a text consists of, so that a machine trained on a
bounded sample judges texts of any length and language.  Trees are grown level by level on
histograms of binned statistics and stored as flat arrays, which whole batches of texts pass
through at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm import words

#: Kinds of bytes; a byte of none of these is a letter beyond ASCII.
KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "blank": b" \t\r\f\v",
    "line_end": b"\n",
    "stop": b".!?",
    "pause": b",;:'\"()-",
    "symbol": bytes(b for b in range(128) if not chr(b).isalnum() and chr(b) not in " \t\r\f\v\n.!?,;:'\"()-"),
}

STATISTICS = (
    *KINDS,
    "non_ascii",
    "log_bytes",
    "log_words",
    "bytes_a_word",
    "distinct_words",
    "distinct_pairs",
    "commonest_word",
    "words_a_line",
    "distinct_lines",
    "upper_of_letters",
)


def _kind_of_byte() -> np.ndarray:
    kinds = np.full(256, len(KINDS), dtype=np.int64)
    for i, members in enumerate(KINDS.values()):
        kinds[list(members)] = i
    return kinds


_KIND = _kind_of_byte()


def _distinct(doc: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``n`` texts: how many different values it has, and the count of its commonest.

    ``value`` holds well-spread hashes, of which the bits that the text's number leaves free count.
    """
    free = 63 - n.bit_length()
    keys = np.sort((doc << free) | (value >> np.uint64(64 - free)).astype(np.int64))
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    of, most = keys[new] >> free, np.zeros(n)
    np.maximum.at(most, of, np.diff(np.r_[new, len(keys)]))
    return np.bincount(of, minlength=n), most


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; for null and empty texts all are 0."""
    n = len(texts)
    data, offsets = words.text_bytes(texts)
    size = np.diff(offsets)
    doc = np.repeat(np.arange(n), size)
    kinds = np.bincount(doc * (len(KINDS) + 1) + _KIND[data], minlength=n * (len(KINDS) + 1)).reshape(n, -1)
    hashes, starts = words.word_hashes(texts)
    n_words = np.diff(starts)
    word_doc = np.repeat(np.arange(n), n_words)
    distinct, most = _distinct(word_doc, hashes, n)
    beside = np.flatnonzero(word_doc[1:] == word_doc[:-1])
    pairs, _ = _distinct(word_doc[beside], words.mix(hashes[beside] * np.uint64(3) + hashes[beside + 1]), n)
    # A line ends with its line feed or with its text.
    ends = np.union1d(np.flatnonzero(data == 10) + 1, offsets[1:][size > 0])
    sums = words.byte_sums(data)
    line_doc = np.searchsorted(offsets, ends, side="left") - 1
    begins = np.maximum(np.r_[0, ends[:-1]], offsets[line_doc]) if len(ends) else ends
    distinct_lines, _ = _distinct(line_doc, words.mix(words.sum_hash(sums, begins, ends)), n)
    n_lines = np.bincount(line_doc, minlength=n)
    share = lambda part, whole: part / np.maximum(whole, 1)
    letters = kinds[:, 0] + kinds[:, 1]
    return np.column_stack(
        [
            share(kinds, size[:, None]),
            np.log1p(size),
            np.log1p(n_words),
            share(size, n_words),
            share(distinct, n_words),
            share(pairs, np.maximum(n_words - 1, 0)),
            share(most, n_words),
            share(n_words, n_lines),
            share(distinct_lines, n_lines),
            share(kinds[:, 1], letters),
        ]
    )


class Trees(NamedTuple):
    """Complete binary trees, one a row: node ``i`` leads to ``2 * i + 1`` or, above its limit, ``2 * i + 2``."""

    start: float
    statistic: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of statistics."""
        tree = np.arange(len(self.leaf))
        node = np.zeros((len(rows), len(tree)), dtype=np.int64)
        inner = self.limit.shape[1]
        for _ in range((inner + 1).bit_length() - 1):
            above = np.take_along_axis(rows, self.statistic[tree, node], axis=1) > self.limit[tree, node]
            node = 2 * node + 1 + above
        return 1.0 / (1.0 + np.exp(-np.clip(self.start + self.leaf[tree, node - inner].sum(axis=1), -40, 40)))


def fit(rows: np.ndarray, label: np.ndarray, n_trees: int = 120, depth: int = 4, bins: int = 64, rate: float = 0.1, least_weight: float = 2.0, ridge: float = 1.0) -> Trees:
    """Boost ``n_trees`` trees of ``depth`` levels on the logistic loss.

    Statistics are binned at their quantiles.  At each level, one histogram of slopes for each
    statistic gives the best split of every node.  A side must keep ``least_weight``, the summed
    variance of its predictions.  Without labels, every text scores 0.5.
    """
    n, width = rows.shape
    share = (label.sum() + 1) / (len(label) + 2)
    start = float(np.log(share / (1 - share)))
    inner, leaves = (1 << depth) - 1, 1 << depth
    statistic = np.zeros((n_trees, inner), dtype=np.int64)
    limit = np.full((n_trees, inner), np.inf)
    leaf = np.zeros((n_trees, leaves))
    if not n:
        return Trees(start, statistic, limit, leaf)
    borders = np.quantile(rows, np.arange(1, bins) / bins, axis=0, method="lower")
    binned = np.column_stack([np.searchsorted(borders[:, f], rows[:, f], side="left") for f in range(width)])
    score = np.full(n, start)
    for t in range(n_trees):
        p = 1.0 / (1.0 + np.exp(-score))
        slope, weight = label - p, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            width_now, first = 1 << level, (1 << level) - 1
            best = np.zeros(width_now)
            cut = np.full((width_now, 2), -1)
            for f in range(width):
                place = (node - first) * bins + binned[:, f]
                low, low_weight = (np.bincount(place, w, width_now * bins).reshape(-1, bins).cumsum(axis=1) for w in (slope, weight))
                high, high_weight = low[:, -1:] - low, low_weight[:, -1:] - low_weight
                gain = low**2 / (low_weight + ridge) + high**2 / (high_weight + ridge) - low[:, -1:] ** 2 / (low_weight[:, -1:] + ridge)
                gain[(low_weight < least_weight) | (high_weight < least_weight)] = 0
                at = gain.argmax(axis=1)
                top = gain[np.arange(width_now), at]
                better = top > best + 1e-9
                best[better] = top[better]
                cut[better] = np.column_stack([np.full(width_now, f), at])[better]
            split = np.flatnonzero(cut[:, 0] >= 0)
            statistic[t, first + split] = cut[split, 0]
            limit[t, first + split] = borders[cut[split, 1], cut[split, 0]]
            node = 2 * node + 1 + (rows[np.arange(n), statistic[t, node]] > limit[t, node])
        own = node - inner
        leaf[t] = rate * np.bincount(own, slope, leaves) / (np.bincount(own, weight, leaves) + ridge)
        score += leaf[t, own]
    return Trees(start, statistic, limit, leaf)


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Trees:
    """Fit on at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    Only the statistics of those documents come to the driver, 18 numbers each.
    """
    sample = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_labelled)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in words.steps(batches, "text"):
            rows = statistics(b.column("text"))
            values = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.record_batch([b.column("id"), b.column("label"), values], ["id", "label", "statistics"])

    found = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(sample), "id")  # as many rows as max_labelled allows
        .select("id", "label", "text")
        .mapInArrow(measure, "id long, label int, statistics array<double>")
        .toArrow()
        .sort_by([("id", "ascending"), ("label", "ascending")])
        .combine_chunks()
    )
    rows = np.array(found.column("statistics").combine_chunks().flatten()).reshape(-1, len(STATISTICS))
    return fit(rows, found.column("label").to_numpy().astype(float))


def score_quality(docs: DataFrame, trees: Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, the probability of good quality, for every row of ``docs``.

    Null and empty texts score alike.  A very long text is measured by itself, as a whole.  Ids
    are integers.  Other columns are ignored; equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in words.steps(batches, "text"):
            yield pa.record_batch([b.column("id"), pa.array(shared.value.scores(statistics(b.column("text"))))], ["id", "score"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(score, "id long, score double").withColumnRenamed("id", id_col)
