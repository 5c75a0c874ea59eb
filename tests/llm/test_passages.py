"""Test compact windows and repeated-passage detection against reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import arrays, passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DUPLICATE_TEXT,
    documents,
    generate_text,
    replace_random_words,
    split,
)
from tests.support import rows
from tests.usage import collect_completed_stages


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 12), max_size=30), min_size=1, max_size=4),
    st.integers(1, 8),
)
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_span(
    sequences, min_span
):
    hashes = [arrays.mix64(np.array(values, np.uint64)) for values in sequences]

    def collect_nodes(row, left, right):
        if right - left + 1 < min_span:
            return []
        centre = left + int(hashes[row][left : right + 1].argmin())
        return [
            *collect_nodes(row, left, centre - 1),
            (row, left, centre, right),
            *collect_nodes(row, centre + 1, right),
        ]

    actual = passages.compact_windows(
        np.concatenate(hashes),
        arrays.sizes_to_offsets([len(values) for values in sequences]),
        min_span,
        1,
    )
    expected = [
        node
        for row, values in enumerate(sequences)
        for node in collect_nodes(row, 0, len(values) - 1)
    ]
    assert list(zip(actual.rows, actual.left, actual.centre, actual.right)) == expected


def verify_passage_starts(
    matches_df, input_rows, passage_words, width
) -> set[tuple[int, int]]:
    """Verify the reported similarities and return the (doc_id, start) pair of every matched passage."""
    words_by_doc = {doc_id: split(text) for doc_id, text in input_rows}
    starts = set()

    def get_shingles(doc_id, start):
        return {
            tuple(words_by_doc[doc_id][i : i + width])
            for i in range(start, start + passage_words - width + 1)
        }

    for (
        doc_id,
        _,
        match_start,
        match_end,
        source_id,
        source_start,
        similarity,
    ) in matches_df.collect():
        passage_starts = range(match_start, match_end - passage_words + 1)
        pairs = [
            (
                get_shingles(doc_id, start),
                get_shingles(source_id, start - match_start + source_start),
            )
            for start in passage_starts
        ]
        assert source_id < doc_id and 0.8 <= similarity == min(
            len(a & b) / len(a | b) for a, b in pairs
        )
        starts |= {(doc_id, start) for start in passage_starts}
    return starts


def test_finds_all_exact_repeats_even_when_all_shingles_are_common(spark):
    rng = random.Random(0)
    input_rows = [(n, " ".join(rng.choices("ab", k=120))) for n in range(40)]
    matches_df = passages.find_passages(
        documents(spark, input_rows),
        passages.PassageConfig(passage_words=14, shingle_words=4),
    )
    first_doc_by_passage, repeats = {}, set()
    for doc_id, text in input_rows:
        for start in range(120 - 13):
            if (
                first_doc_by_passage.setdefault(
                    text[2 * start : 2 * start + 27], doc_id
                )
                < doc_id
            ):
                repeats.add((doc_id, start))
    assert (
        len(repeats) > 200
        and verify_passage_starts(matches_df, input_rows, 14, 4) >= repeats
    )


def test_finds_near_duplicate_passages_and_ignores_short_overlaps(spark):
    originals = [
        (
            n,
            f"{generate_text(n, 30)} {generate_text(('shared', n), 55)} {generate_text(-n - 1, 30)}",
        )
        for n in range(60)
    ]
    copies = [
        (
            100 + n,
            f"{generate_text(100 + n, n)} {replace_random_words(generate_text(('shared', n), 55), 1, n)}",
        )
        for n in range(60)
    ]
    short_overlaps = [
        (
            200 + n,
            f"{generate_text(200 + n, 40)} {generate_text(('shared', n), 40)} {generate_text(300 + n, 40)}",
        )
        for n in range(60)
    ]
    input_rows = [*originals, *copies, *short_overlaps]
    matches_df = passages.find_passages(documents(spark, input_rows))
    flagged_ids = {
        doc_id for doc_id, _ in verify_passage_starts(matches_df, input_rows, 50, 5)
    }
    assert flagged_ids <= set(range(100, 160)) and len(flagged_ids) >= 57


@pytest.mark.parametrize("block_windows", [2, 1000])
def test_older_variants_do_not_mask_near_duplicate_source(
    spark, monkeypatch, block_windows
):
    monkeypatch.setattr(passages, "BLOCK_WINDOWS", block_windows, raising=False)
    # The texts and their modified copies are synthetic test data.
    input_rows = [
        (n, replace_random_words(generate_text(n, 60), 4, ("older", n)))
        for n in range(30)
    ]
    input_rows += [(100 + n, generate_text(n, 60)) for n in range(30)]
    input_rows += [
        (
            200 + n,
            f"{generate_text(-n - 1, n % 7)} {replace_random_words(generate_text(n, 60), 1, n)}",
        )
        for n in range(30)
    ]
    input_rows += [
        (300 + n, replace_random_words(f"{generate_text('refrain', 35)} " * 3, 2, n))
        for n in range(6)
    ]
    shingle_sets = [
        (doc_id, start, {tuple(doc_words[i : i + 5]) for i in range(start, start + 46)})
        for doc_id, doc_words in ((doc_id, split(text)) for doc_id, text in input_rows)
        for start in range(len(doc_words) - 49)
    ]
    expected = {
        (doc_id, start)
        for doc_id, start, a in shingle_sets
        if any(
            len(a & b) / len(a | b) >= 0.8
            for source_id, _, b in shingle_sets
            if source_id < doc_id and not a.isdisjoint(b)
        )
    }
    assert (
        verify_passage_starts(
            passages.find_passages(documents(spark, input_rows)), input_rows, 50, 5
        )
        == expected
    )


def test_remove_passages_drops_later_copies_and_preserves_edge_case_rows(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (None, DUPLICATE_TEXT),
            (9100, f"Über\n{DUPLICATE_TEXT.replace('a', 'A')}  end"),
        ],
    )
    expected_df = documents(
        spark, [*EDGE_CASE_ROWS, (None, DUPLICATE_TEXT), (9100, "Über\nend")]
    )
    assert rows(
        passages.remove_passages(docs_df, passages.find_passages(docs_df))
    ) == rows(expected_df)


def test_search_leaves_only_matches_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "shoptrail.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    # The texts and their copies are synthetic test data.
    matches_df = passages.find_passages(
        documents(spark, [(n, generate_text(n % 3, 80)) for n in range(6)])
    )
    assert rows(matches_df, "doc_id", "source_doc_id", "start_word", "end_word") == [
        (n + 3, n, 0, 80) for n in range(3)
    ]
    assert {folder.name.rpartition("-")[0] for folder in tmp_path.iterdir()} == {
        "settled",
        "near-passages",
    }


def test_windows_are_not_shuffled_as_individual_rows(spark):
    # The texts and their copies are synthetic test data. They contain about 20,000 windows.
    docs_df = documents(
        spark, [(n, generate_text(n % 36, 2000)) for n in range(40)]
    ).coalesce(1)
    stages = collect_completed_stages(spark, lambda: passages.find_passages(docs_df))
    assert 0 < max(stage.shuffleWriteRecords() for stage in stages) < 5000


@pytest.mark.parametrize("shingles_at_once", [50, 1 << 16])
def test_batched_search_matches_per_passage_search(monkeypatch, shingles_at_once):
    monkeypatch.setattr(passages, "SHINGLES_AT_ONCE", shingles_at_once)
    # The modified copies are synthetic test data.
    windows = [
        replace_random_words(generate_text("crowd", 58), 1 + n % 2, n)
        for n in range(60)
    ]
    index = passages.WindowIndex(
        pa.record_batch({"tile": [1] * 60, "doc_id": list(range(60)), "text": windows}),
        passages.PassageConfig(),
    )

    def find_matches(*batches):
        return sorted(
            match
            for batch in batches
            for match_columns in index.matches(batch)
            for match in zip(*match_columns)
        )

    shingle_sets = {
        (row, index.bounds[row] + start): {
            tuple(window_words[i : i + 5]) for i in range(start, start + 46)
        }
        for row, window_words in enumerate(map(split, windows))
        for start in range(len(window_words) - 49)
    }
    expected = {
        (start, source_start, similarity)
        for (row, start), a in shingle_sets.items()
        for (source_row, source_start), b in shingle_sets.items()
        if source_row < row and (similarity := len(a & b) / len(a | b)) >= 0.8
    }
    batched_matches = find_matches(index.starts)
    assert (
        batched_matches == find_matches(*index.starts[:, None])
        and set(batched_matches) <= expected
    )
    assert len(batched_matches) > 100 and [
        match[0] for match in batched_matches
    ] == sorted({match[0] for match in expected})
