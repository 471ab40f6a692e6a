"""Score texts for toxicity with a factorization machine over hashed terms.

Besides a weight for each term, the machine learns a short vector for each, whose products
weigh every pair of terms in a text.  So two terms that are harmless apart can count together,
which a sum of single weights cannot express.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm import words

#: Terms share this many slots by their hash.
SLOT_BITS = 20

#: Bytes at the start of a word that form its stem.
STEM_BYTES = 5


class Machine(NamedTuple):
    """``place`` leads from a term's slot to its row in ``weights`` and ``factors``, or to -1."""

    bias: float
    place: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        slots, starts = term_slots(texts)
        place = self.place[slots]
        doc = np.repeat(np.arange(len(texts)), np.diff(starts))[place >= 0]
        return sigmoid(self.bias + interactions(self.weights, self.factors, doc, place[place >= 0], len(texts))[0])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def term_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the distinct terms of each text, and where each text's slots start.

    A text's terms are its words and their stems, so inflected forms share what is learnt.
    """
    whole, starts = words.word_hashes(texts)
    stems, _ = words.word_hashes(texts, STEM_BYTES)
    doc = np.repeat(np.arange(len(texts)), np.diff(starts)) << SLOT_BITS
    slot = lambda hashes: (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    both = np.unique(np.concatenate([doc | slot(whole), doc | slot(words.mix(stems))]))
    return both & ((1 << SLOT_BITS) - 1), np.searchsorted(both >> SLOT_BITS, np.arange(len(texts) + 1))


def interactions(weights: np.ndarray, factors: np.ndarray, doc: np.ndarray, term: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``n`` texts: single weights plus pair products, and its sum of factors."""
    total = np.bincount(doc, weights[term], n)
    sums = np.stack([np.bincount(doc, f[term], n) for f in factors])
    squares = np.bincount(doc, (factors**2).sum(axis=0)[term], n)
    return total + 0.5 * ((sums**2).sum(axis=0) - squares), sums


def fit(
    doc: np.ndarray, slot: np.ndarray, label: np.ndarray, n_factors: int = 4, steps: int = 800, batch: int = 500, rate: float = 0.02, decay: float = 2e-3, least_z: float = 4.5, seed: int = 3
) -> Machine:
    """Fit by Adam on the logistic loss; ``doc`` is sorted.

    Only terms take part whose shares among toxic and other documents differ by at least
    ``least_z`` standard errors.  The rest would add noise that grows with a text's length.  A
    term that counts only beside another one shows such a difference as well.
    """
    rng = np.random.default_rng(seed)
    toxic, seen = (np.bincount(slot, w, 1 << SLOT_BITS) for w in (label[doc], None))
    n_toxic, n = max(label.sum(), 1), max(len(label), 2)
    n_other, pooled = max(n - n_toxic, 1), (seen + 1) / (n + 2)
    error = np.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_other))
    often = np.flatnonzero(np.abs(toxic / n_toxic - (seen - toxic) / n_other) >= least_z * error)
    place = np.full(1 << SLOT_BITS, -1, dtype=np.int32)
    place[often] = np.arange(len(often))
    doc, term = doc[place[slot] >= 0], place[slot][place[slot] >= 0]
    starts = np.searchsorted(doc, np.arange(len(label) + 1))
    share = float(np.clip(label.mean() if len(label) else 0.0, 1e-4, 1 - 1e-4))
    # Rows: single weights, then factors, then the bias in a column of its own.
    values = np.zeros((n_factors + 1, len(often) + 1))
    values[1:, :-1] = rng.normal(0, 0.02, (n_factors, len(often)))
    values[0, -1] = np.log(share / (1 - share))
    mean, spread, step = np.zeros_like(values), np.zeros_like(values), 0
    while step < steps and len(label):
        order = rng.permutation(len(label))
        for own in np.array_split(order, -(-len(order) // batch)):
            sizes = starts[own + 1] - starts[own]
            at = np.repeat(starts[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            d, t = np.repeat(np.arange(len(own)), sizes), term[at]
            score, sums = interactions(values[0, :-1], values[1:, :-1], d, t, len(own))
            error = (sigmoid(values[0, -1] + score) - label[own]) / len(own)
            slope = np.zeros_like(values)
            slope[0, :-1] = np.bincount(t, error[d], len(often))
            slope[0, -1] = error.sum()
            for k in range(n_factors):
                slope[k + 1, :-1] = np.bincount(t, error[d] * (sums[k][d] - values[k + 1][t]), len(often))
            step += 1
            mean += 0.1 * (slope - mean)
            spread += 0.001 * (slope**2 - spread)
            values[:, :-1] *= 1 - rate * decay * 10
            values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return Machine(float(values[0, -1]), place, values[0, :-1].copy(), values[1:, :-1].copy())


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 12_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Machine:
    """Fit on at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    Only the distinct terms of those documents come to the driver, as 4-byte slots.
    """
    sample = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_labelled)
    )

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in words.steps(batches, "text"):
            slots, starts = term_slots(b.column("text"))
            lists = pa.LargeListArray.from_arrays(pa.array(starts), pa.array(slots.astype(np.int32))).cast(pa.list_(pa.int32()))
            yield pa.record_batch([b.column("id"), b.column("label"), lists], ["id", "label", "slots"])

    rows = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(sample), "id")  # as many rows as max_labelled allows
        .select(F.col("id").cast("long").alias("id"), "label", "text")
        .mapInArrow(terms, "id long, label int, slots array<int>")
        .toArrow()
        .sort_by([("id", "ascending"), ("label", "ascending")])
        .combine_chunks()
    )
    slots = rows.column("slots").combine_chunks()
    sizes = np.diff(slots.offsets.to_numpy())
    return fit(np.repeat(np.arange(len(sizes)), sizes), slots.flatten().to_numpy(), rows.column("label").to_numpy().astype(float))


def score_toxicity(docs: DataFrame, machine: Machine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, the probability of being toxic, for every row of ``docs``.

    Null and empty texts get the score of a text without known terms.  Ids are integers.
    Other columns are ignored; equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in words.steps(batches, "text"):
            yield pa.record_batch([b.column("id"), pa.array(shared.value.scores(b.column("text")))], ["id", "score"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(score, "id long, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id", folds: int = 3, fold: int = 1) -> Column:
    """Whether a document is kept from training: by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold
