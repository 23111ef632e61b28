from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm.suffix_array import build_lcp_array, suffix_array

repetitive_sequences = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 1, 255, 2**30]), max_size=5), st.integers(1, 20)
    ),
    max_size=5,
).map(
    lambda parts: [
        symbol for pattern, n_repeats in parts for symbol in pattern * n_repeats
    ]
)


@settings(deadline=None, database=None, max_examples=200)
@given(repetitive_sequences, st.none() | st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_naive_sort(text, depth):
    symbols = np.array(text, dtype=np.int32)
    order = suffix_array(symbols, depth)
    suffixes = [text[start:][:depth] for start in order]

    assert sorted(order) == list(range(len(text)))
    assert suffixes == sorted(suffixes)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)]
    assert build_lcp_array(symbols, order, depth).tolist() == expected_lcp


def test_long_single_symbol_run_avoids_quadratic_time():
    symbols = np.zeros(300_000, dtype=np.uint8)
    lcp = build_lcp_array(symbols, suffix_array(symbols))
    assert (lcp == np.arange(len(symbols))).all()
