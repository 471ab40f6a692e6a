from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from ledgerstar.llm.decontamination import find_benchmark_passages
from ledgerstar.llm.words import word_hashes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_hashed_words_are_the_words():
    texts = ["", None, "Abc aBC-abc", "abc", "é É", "x" * 5000, "a", "a b", "...", "Z9z"]
    hashes, starts = word_hashes(pa.array(texts))
    found = [hashes[a:b].tolist() for a, b in zip(starts, starts[1:])]
    assert [len(f) for f in found] == [len(words(t)) for t in texts]
    known = {}
    for text, own in zip(texts, found):
        for word, value in zip(words(text), own):
            assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known)


def brute(doc, items, width):
    """Words hit and items found by comparing every item window with every place."""
    own, hit, ids = words(doc), set(), set()
    for item, text in items:
        of = words(text)
        for k in range(max(1, len(of) - width + 1) if of else 0):
            window = of[k : k + width]
            for i in range(len(own) - len(window) + 1):
                if own[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    ids |= {str(item)} - {"None"}
    return len(own), sorted(hit), sorted(ids)


@pytest.mark.parametrize("block_windows", [1_000, 7])
def test_equals_comparing_every_window(spark, rows, block_windows):
    draw = random.Random(4)
    some = lambda n: [draw.choice("a b c dé E".split()) for _ in range(n)]
    items = [(i, " ".join(some(draw.choice([3, 5, 6, 9])))) for i in range(8)] + [(8, None), (9, "..."), (None, "a b c a b"), (1, "c c c c c c"), (10, "A")]
    docs = [(i, " - ".join(some(draw.randint(0, 60)))) for i in range(40)] + [(40, None), (41, ""), (42, " ".join(some(3000)))]
    found = find_benchmark_passages(
        spark, rows("doc_id long, text string, items int", *[(*d, 1) for d in docs]), rows("item_id long, text string", *items), width=5, block_windows=block_windows
    ).collect()
    assert len(found) == len(docs)
    for row in found:
        hit = [i for s in row.spans for i in range(s["first"], s["end"])]
        assert (row.n_words, hit, row["items"]) == brute(dict(docs)[row.doc_id], items, 5)


def test_empty_tables(spark, rows):
    docs, items = rows("doc_id long, text string", (1, "a b")), rows("item_id long, text string", (1, "a b"))
    assert find_benchmark_passages(spark, docs.limit(0), items).count() == 0
    assert [tuple(r) for r in find_benchmark_passages(spark, docs, items.limit(0)).collect()] == [(1, 2, [], [])]


def test_one_opening_in_all_items_and_documents(spark, rows):
    opening = "answer the following question with one of these five letters only"
    items = [(i, f"{opening} item{i}") for i in range(300)]
    docs = [(i, f"x {opening} y") for i in range(50)] + [(50, f"{opening} item7"), (51, "clean")]
    found = {r.doc_id: r for r in find_benchmark_passages(spark, rows("doc_id long, text string", *docs), rows("item_id long, text string", *items)).collect()}
    everything = sorted(str(i) for i in range(300))
    assert len(found) == 52 and all(found[i]["items"] == everything for i in range(51)) and found[51]["items"] == []
    assert found[50].spans[0].end == found[50].n_words == 12
