from os.path import commonprefix

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from feedloom.llm.suffix_arrays import (
    adjacent_common_prefixes,
    doubling_suffix_array,
    two_stage_suffix_array,
)

fragments = st.lists(st.sampled_from([0, 1, 97, 255]), max_size=6).map(bytes)
repetitive_bytes = st.lists(st.tuples(fragments, st.integers(1, 60)), max_size=6).map(
    lambda runs: b"".join(fragment * count for fragment, count in runs)
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.one_of(st.binary(max_size=200), repetitive_bytes))
@example(b"")
@example(b"\0" * 300)
@example(b"\0\1" * 200 + b"\0")
@example(b"mississippi")
def test_suffix_and_lcp_arrays_match_brute_force(data):
    text = np.frombuffer(data, np.uint8)
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    suffix_array = two_stage_suffix_array(text)
    assert suffix_array.tolist() == expected == doubling_suffix_array(text).tolist()

    expected_lcp = [
        len(commonprefix([data[prev:], data[curr:]]))
        for prev, curr in zip([len(data), *expected], expected)
    ]
    assert adjacent_common_prefixes(text, suffix_array).tolist() == expected_lcp


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.one_of(st.binary(max_size=200), repetitive_bytes),
    st.lists(st.booleans(), min_size=1, max_size=40),
)
@example(b"mississippi", [False])
@example(b"zyx" + b"\0" * 300, [True] + [False] * 39)
def test_sparse_suffix_and_lcp_arrays_match_brute_force(data, pattern):
    text = np.frombuffer(data, np.uint8)
    mask = np.resize(pattern, len(data))
    expected = sorted(np.flatnonzero(mask).tolist(), key=lambda start: data[start:])
    suffix_array = two_stage_suffix_array(text, mask)
    assert suffix_array.tolist() == expected

    expected_lcp = [
        len(commonprefix([data[prev:], data[curr:]]))
        for prev, curr in zip([len(data), *expected], expected)
    ]
    assert adjacent_common_prefixes(text, suffix_array).tolist() == expected_lcp
