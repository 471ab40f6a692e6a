from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerstar.llm.suffixes import permuted_common_prefixes, suffix_array

some_text = st.one_of(
    st.binary(max_size=80),
    st.text("ab", max_size=120).map(str.encode),
    st.tuples(st.text("abc", max_size=9), st.integers(1, 40)).map(lambda x: (x[0] * x[1]).encode()),
)


@settings(max_examples=600, deadline=None)
@given(some_text)
def test_equals_sorting_all_suffixes(text):
    order = suffix_array(np.frombuffer(text, np.uint8))
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = permuted_common_prefixes(np.frombuffer(text, np.uint8), order)
    for before, at in zip(order, order[1:]):
        a, b = text[before:], text[at:]
        assert shared[at] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    assert not len(order) or shared[order[0]] == 0
