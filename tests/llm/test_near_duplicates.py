"""Test MinHash grouping and edit-distance fingerprints against brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import arrays, fingerprints, linking, minhash, texts
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DUPLICATE_TEXT,
    documents,
    edit_distance,
    apply_random_edits,
    sort_rows,
    generate_text,
    replace_random_words,
    split,
    words,
)
from tests.support import rows


def shingle_set(text: str | None) -> set:
    tokens = split(text)
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


@pytest.mark.parametrize("block_weight", [linking.BLOCK_BYTES, 20_000])
def test_duplicate_groups_match_brute_force_even_when_buckets_are_split(
    spark, block_weight
):
    base_text = generate_text("family", 200)
    chain_words = words("chain", 400)
    boundary_words = words("border", 24)
    variant_text = replace_random_words(base_text, 5, "cousin")
    input_rows = [
        *((n, replace_random_words(base_text, n % 9, n)) for n in range(120)),
        *((n, replace_random_words(variant_text, n % 4, n)) for n in range(120, 150)),
        *(
            (200 + n * 7 % 40, " ".join(chain_words[6 * n : 6 * n + 100]))
            for n in range(40)
        ),
        (300, " ".join(boundary_words)),
        (301, " ".join(boundary_words[:21])),
        (302, " ".join(boundary_words[4:])),
        (303, "two\nwords"),
        (304, "two words two"),
        (None, base_text),
        *EDGE_CASE_ROWS,
    ]
    doc_shingles = [(doc_id, shingle_set(text)) for doc_id, text in input_rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if shingles and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(candidates, 2)
        if 185 * len(x & y) >= 85 * (len(x) + len(y))
    ]
    component_ids = {
        node: min(group)
        for group in brute_force.components(dict(candidates), edges)
        for node in group
    }
    assert component_ids[301] == 300 != component_ids[302]
    expected = [
        (
            key,
            len(shingles),
            component_ids.get(key, key),
            component_ids.get(key, key) == key,
        )
        for key, shingles in doc_shingles
    ]
    groups_df = minhash.find_duplicate_groups(
        documents(spark, input_rows), 0.85, block_weight=block_weight
    )
    assert rows(groups_df, "doc_id", "n_shingles", "component_id", "kept") == sort_rows(
        expected
    )


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (9100, replace_random_words(DUPLICATE_TEXT, 1, 0)),
            (9101, DUPLICATE_TEXT.replace(" ", "\n")),
        ],
    )
    assert rows(minhash.drop_near_duplicates(docs_df)) == rows(
        documents(spark, EDGE_CASE_ROWS)
    )


def test_signature_collisions_fit_binomial_model_assumed_by_threshold():
    word_lists = [words(seed, 204) for seed in range(600)]
    strings = [
        " ".join(part)
        for doc_words in word_lists
        for part in (doc_words[:189], doc_words[15:])
    ]
    signatures = minhash.signatures(*minhash.shingle_sets(pa.array(strings), 5), 64)
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(64 * 0.85, abs=0.5)
    assert collisions.std() < 1.15 * (64 * 0.85 * 0.15) ** 0.5
    assert collisions.min() > minhash.match_threshold(0.85, 64) > 32


def test_random_walks_follow_shared_random_bits():
    symbols = np.random.default_rng(0).integers(256, size=(2, 1500), dtype=np.uint8)
    walk_bits = (
        arrays.random_uint64(fingerprints.NUM_WALKS * fingerprints.PERIOD * 256, seed=3)
        >> 63
    ).reshape(-1, 1024, 256)
    for bits, visit_counts in zip(
        walk_bits, fingerprints.EditEmbedding().stays(symbols)
    ):
        step, position, expected = 0, 0, np.zeros(1500)
        while position < 1500:
            expected[position] += 1
            step, position = step + 1, position + int(
                bits[step % 1024, symbols[1, position]]
            )
        np.testing.assert_array_equal(visit_counts[1], expected)


def test_similarity_decreases_with_edits_and_is_independent_of_other_rows(spark):
    pairs = [
        (
            edits,
            generate_text(n, 400),
            apply_random_edits(generate_text(n, 400), edits, n),
        )
        for edits in (0, 2, 20, 2000)
        for n in range(15)
    ]
    docs_df = documents(
        spark, [*pairs, *((-1, text, text or "") for _, text in EDGE_CASE_ROWS)]
    )
    compared_df = docs_df.select(
        "doc_id",
        "text",
        fingerprints.compare_fingerprints("text", "source").alias("found"),
    ).cache()
    similarity = dict(
        rows(
            compared_df.selectExpr("doc_id", "found.likeness[1] AS near")
            .groupBy("doc_id")
            .avg("near")
        )
    )
    assert (
        similarity[-1]
        == similarity[0]
        == 1
        > similarity[2]
        > 0.85
        > similarity[20]
        > 0.2
        > similarity[2000]
    )
    text, fingerprint = (
        compared_df.where("doc_id = 2")
        .selectExpr("text", "found.fingerprints[0]")
        .first()
    )
    assert (
        fingerprint == fingerprints.EditEmbedding().fingerprints([text]).tobytes().hex()
    )


@settings(deadline=None, max_examples=300)
@given(st.text("ab😀", max_size=40), st.text("ab😀", max_size=40), st.integers(0, 12))
def test_bounded_check_matches_full_edit_distance(left, right, max_edits):
    actual = fingerprints.is_within_edit_distance(
        texts.code_points(left), texts.code_points(right), max_edits
    )
    assert actual == (edit_distance(left, right) <= max_edits)


def test_banding_groups_only_copies_within_max_edits(spark):
    copies = [
        (4 * n + k, apply_random_edits(generate_text(n, 300), edits, n))
        for n in range(50)
        for k, edits in enumerate((0, 0, 3, 60))
    ]
    actual = rows(
        fingerprints.group_by_edit_distance(
            documents(spark, [*copies, *EDGE_CASE_ROWS]), max_edits=5
        )
    )
    duplicates = {
        doc_id: component for doc_id, component in actual if doc_id != component
    }
    assert len(actual) == len(copies) + len(EDGE_CASE_ROWS)
    assert (
        duplicates.items()
        <= {4 * n + k: 4 * n for n in range(50) for k in (1, 2)}.items()
    )
    assert len(duplicates) >= 98


def test_copies_at_default_edit_limit_are_grouped_at_any_length(spark):
    # The texts and their corrupted copies are synthetic test data.
    originals = [generate_text(n, 20 + 3 * n) for n in range(100)]
    copies = [
        (100 + n, apply_random_edits(text, fingerprints.MAX_EDITS, n))
        for n, text in enumerate(originals)
    ]
    actual = rows(
        fingerprints.group_by_edit_distance(
            documents(spark, [*enumerate(originals), *copies])
        )
    )
    assert sum(doc_id != component for doc_id, component in actual) == 100
    assert actual == [(n, n % 100) for n in range(200)]


def test_batch_verification_of_short_texts_matches_exact_edit_distance():
    # The corrupted copies are synthetic test data.
    strings = [
        apply_random_edits(generate_text("short", 6), n % 16, n) for n in range(200)
    ]
    match_mask = fingerprints.EditComparer(pa.array(strings), 6).confirm(
        0, np.arange(200)
    )
    assert match_mask.tolist() == [
        edit_distance(strings[0], other) <= 6 for other in strings
    ]
