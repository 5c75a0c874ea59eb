"""Tests for suffix arrays and exact substring deduplication against a brute-force substring index."""

import random
import re
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import exact_repeats
from shoptrail.llm.suffix_arrays import longest_previous_factors
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import rows


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"\0a\xff"), min_size=12, max_size=90).map(bytes),
    st.integers(1, 12),
)
def test_longest_previous_factors(data, depth):
    suffixes = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    lengths, sources = longest_previous_factors(
        np.frombuffer(data, np.uint8), np.arange(len(suffixes)), depth
    )
    for start, (suffix, length, source) in enumerate(zip(suffixes, lengths, sources)):
        assert length == max(
            (len(commonprefix([suffix, earlier])) for earlier in suffixes[:start]),
            default=0,
        )
        assert not length or (
            source < start and suffixes[source][:length] == suffix[:length]
        )


def removed_by_brute_force(input_rows, min_bytes, keep_first):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in input_rows]
    occurrences = defaultdict(list)
    for doc_id, data in encoded:
        for start in range(len(data) - min_bytes + 1):
            occurrences[data[start : start + min_bytes]].append(
                (doc_id is not None, doc_id or 0, start)
            )
    first_occurrences = {
        substring: min(positions)
        for substring, positions in occurrences.items()
        if len(positions) > 1
    }
    for doc_id, data in set(encoded):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            first = first_occurrences.get(data[start : start + min_bytes])
            if first and not (
                keep_first and first == (doc_id is not None, doc_id or 0, start)
            ):
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        if spans := [run.span() for run in re.finditer(b"\1+", removal_mask)]:
            yield doc_id, spans, sum(removal_mask), bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            )


@pytest.mark.parametrize(
    ("keep_first", "anchor_bytes"), [(False, 1 << 19), (False, 400), (True, 400)]
)
def test_repeats_match_brute_force_even_when_anchors_are_split(
    spark, keep_first, anchor_bytes
):
    rng = random.Random(0)
    shared_text = generate_text("common", 30)
    input_rows = [
        *(
            (
                n,
                generate_text(n, n % 9)
                + shared_text[rng.randint(0, 59) : rng.randint(60, 169)]
                + generate_text(-n, 5),
            )
            for n in range(80)
        ),
        *(
            (n, "".join(rng.choices(["aaaaaaaaaaaa", "é", "b"], k=30)))
            for n in range(100, 120)
        ),
        (200, "ab" * 3000),
        (201, generate_text("inner", 12) + "|" + generate_text("inner", 12)),
        (202, generate_text("border", 20)[:50]),
        (203, generate_text("border", 20)[50:]),
        (204, generate_text("border", 20)[25:75]),
        (205, "z" * 41),
        (206, generate_text("period", 4) * 3),
        (None, shared_text),
        *EDGE_CASE_ROWS,
    ]
    repeats_df = exact_repeats.find_repeats(
        documents(spark, input_rows), 40, keep_first, anchor_bytes
    )
    expected = removed_by_brute_force(input_rows, 40, keep_first)
    assert rows(repeats_df, "doc_id", "spans", "n_removed", "kept") == sort_rows(
        expected
    )


def test_remove_repeats_keeps_first_occurrence_and_respects_utf8_boundaries(spark):
    shared_text = generate_text("shared", 100)
    docs_df = documents(
        spark,
        [(2, f"two:{shared_text}è!"), (1, f"one;{shared_text}é!"), *EDGE_CASE_ROWS],
    )
    expected_df = documents(
        spark, [(2, "two:!"), (1, f"one;{shared_text}é!"), *EDGE_CASE_ROWS]
    )
    assert rows(exact_repeats.remove_repeats(docs_df)) == rows(expected_df)
