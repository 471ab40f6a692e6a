from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgerstar.llm import substring_dedup
from ledgerstar.llm.substring_dedup import remove_repeated_text


def brute(texts, length):
    data = {i: (t or "").encode() for i, t in texts}
    times = Counter(d[k : k + length] for d in data.values() for k in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if times[d[k : k + length]] > 1:
                gone[k : k + length] = b"\x01" * length
        runs = [k for k in range(len(d)) if gone[k] and not (k and gone[k - 1])]
        out[i] = len(d), sum(gone), len(runs), bytes(b for b, g in zip(d, gone) if not g)
    return out


@pytest.mark.parametrize("shard_bytes", [1 << 20, 3000])
def test_equals_counting_every_string(spark, rows, monkeypatch, shard_bytes):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(substring_dedup, "SCAN_BYTES", 5000)
    draw = random.Random(6)
    some = lambda n: "".join(draw.choices("abcdeé ßn\n", k=n))
    passages = [some(n) for n in (70, 150, 170, 185, 199, 200, 201, 260, 600, 3000)]
    texts = [some(draw.randrange(400)) + "".join(draw.choice(passages) + some(draw.choice([0, 1, 30, 300])) for _ in range(draw.randrange(4))) for _ in range(120)]
    texts += [None, "", "a" * 199, "b" * 200, "c" * 201, "ab" * 700, "ab" * 300, some(20_000), texts[7], texts[7], "x" + texts[9], some(137) * 9]
    edited = list(some(900))
    for i in range(40):  # near copies, each with one change somewhere
        copy = edited[:]
        copy[draw.randrange(900)] = "X"
        texts.append("".join(copy))
    table = [(i * 7, t) for i, t in enumerate(texts)]
    found = remove_repeated_text(spark, rows("doc_id long, text string, kept int", *[(*r, 1) for r in table])).collect()
    got = {r.doc_id: (r.n_bytes, sum(s["end"] - s["first"] for s in r.removed), len(r.removed), bytes(r.kept)) for r in found}
    assert got == brute(table, 200)


def test_empty_table(spark, rows):
    assert remove_repeated_text(spark, rows("doc_id long, text string")).count() == 0
