from __future__ import annotations

import hashlib
import random
import re

import pytest

from ledgerstar.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, words int"


def plainly(data, ids=()):
    """The same from whole conversations, node by node."""
    talks = {i: [] for i in ids if i is not None}
    for c, turn, role, text, *_ in data:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    talks = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in talks.items()}
    members = {}
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(talk[:d], []).append(c)
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(rb"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        yield min(own), len(node), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()


def key(row):
    return tuple(row)[:2]


def talks(n, seed=2):
    """Made-up turns: few different texts, so that openings repeat; a third are one conversation."""
    draw = random.Random(seed)
    for c in range(n):
        for turn in range(draw.randint(1, 9) if c % 3 else 4):
            text = draw.choice(["a b", "a\tb c", "ö", ""]) if c % 3 else "same text"
            yield c, turn, "user" if turn % 2 == 0 else "assistant", text, "", 0


ODD = [(1000, None, None, None, "", 0), (1000, None, "user", "x", "", 0), (1000, 3, "user", "a", "", 0), (1000, 3, "user", "a", "", 0), (None, 0, "user", "y", "", 0), (-5, 0, "user", "word " * 200_000, "", 0)]


@pytest.mark.parametrize("height", [8, 2])
def test_equals_comparing_whole_conversations(spark, rows, monkeypatch, height):
    monkeypatch.setattr(trie, "LEAST_HEIGHT", height)
    data = [*talks(90), *ODD]
    found = trie.conversation_trie(spark, rows(SCHEMA, *data), rows("conv_id long", (2000,), (2001,), (3,), (None,)))
    expected = plainly(data, [2000, 2001, 3])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected, key=key)


def test_a_long_conversation_takes_few_bands(spark, rows):
    data = [(c, turn, "user", f"turn {turn if turn < 150 else c}", "", 0) for c in (7, 8) for turn in range(160)]
    found = trie.conversation_trie(spark, rows(SCHEMA, *data)).collect()
    assert sorted(map(tuple, found), key=key) == sorted(plainly(data), key=key)


def test_no_conversations_give_no_nodes(spark, rows):
    assert trie.conversation_trie(spark, rows(SCHEMA)).collect() == []
    (root,) = trie.conversation_trie(spark, rows(SCHEMA), rows("conv_id long", (4,))).collect()
    assert tuple(root)[:7] == (4, 0, None, 1, 0, 1, 0)
