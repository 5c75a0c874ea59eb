"""Tests for the array and text helpers against naive reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import arrays, postings, texts
from shoptrail.sources.tables import create_local_table
from tests.llm.corpus import split
from tests.support import rows


@settings(deadline=None)
@given(st.lists(st.integers(0, 20), max_size=70))
def test_nearest_smaller_values(values):
    previous_smaller, next_smaller = arrays.nearest_smaller(np.array(values, np.int64))
    for i, value in enumerate(values):
        smaller_indices = [
            j for j, other_value in enumerate(values) if other_value < value
        ]
        assert previous_smaller[i] == max(
            (j for j in smaller_indices if j < i), default=-1
        )
        assert next_smaller[i] == min(
            (j for j in smaller_indices if j > i), default=len(values)
        )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 8))), st.integers(1, 3))
def test_covered_ranges_match_brute_force(intervals, min_coverage):
    starts, sizes = np.array(intervals, np.int64).reshape(-1, 2).T
    expected = [
        position
        for position in range(40)
        if sum(start <= position <= start + size for start, size in intervals)
        >= min_coverage
    ]
    np.testing.assert_array_equal(
        arrays.find_covered_ranges(starts, starts + sizes, min_coverage),
        arrays.find_consecutive_ranges(np.array(expected)),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "A", " ", "\x0b", "é", "\x00", " ", "b" * 15])
        ).map("".join)
    )
)
def test_shingle_hashes_match_iff_tokens_match(strings):
    hashes, offsets = texts.hash_shingles(
        texts.split_on_whitespace(pa.array(strings, pa.string())), 3
    )
    token_lists = [split(text) for text in strings]
    expected = [
        [
            tuple(tokens[start : start + 3])
            for start in range(max(len(tokens) - 2, bool(tokens)))
        ]
        for tokens in token_lists
    ]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in expected]
    all_shingles = [shingle for shingles in expected for shingle in shingles]
    assert (
        len(set(zip(all_shingles, hashes)))
        == len(set(all_shingles))
        == len(set(hashes))
    )


def test_rebatch_by_key_never_splits_a_group():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1], [1, 2, 3], [3], [4])
    ]
    assert [
        batch["key"].to_pylist() for batch in texts.rebatch_by_key(batches, "key")
    ] == [[1, 1, 1, 1, 2], [3, 3], [4]]


def test_finds_duplicate_keys_within_and_across_slices(spark):
    slices = [np.array(keys) for keys in ([7, 7, 7, 1, 2], [2, 3, 7], [4, 4])]
    posting_rows = [
        pair
        for keys in slices
        for pair in zip(keys.tolist(), postings.rank_local_duplicates(keys).tolist())
    ]
    duplicates_df = postings.recurring(
        create_local_table(spark, posting_rows, {"key": "bigint", "repeat": "int"})
    )
    assert [key for (key,) in rows(duplicates_df)] == [2, 2, 4, 4, 7, 7, 7, 7]


@given(st.lists(st.integers(0, 20), max_size=70), st.booleans())
def test_stable_argsort_is_exact_even_if_only_low_bits_differ(values, mix_bits):
    hashes = (
        arrays.mix64(np.array(values, np.uint64))
        if mix_bits
        else np.array(values, np.uint64)
    )
    assert (
        arrays.stable_argsort(hashes).tolist()
        == np.argsort(hashes, kind="stable").tolist()
    )
