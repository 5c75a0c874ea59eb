"""Tests for benchmark contamination detection against brute-force alignment."""

import random

from shoptrail.llm import decontamination, texts
from shoptrail.sources.tables import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DUPLICATE_TEXT,
    documents,
    edit_distance,
    apply_random_edits,
    generate_text,
)
from tests.support import rows


def test_passage_index_finds_all_matches_with_exact_edit_distances(monkeypatch):
    monkeypatch.setattr(decontamination, "SCAN_CHARS", 300)
    rng = random.Random(0)
    passages = ["".join(rng.choices("ab字", k=size)) for size in (24, 40, 59)] + [
        "a" * 30
    ]
    max_edits = [len(passage) // 8 for passage in passages]
    index = decontamination.PassageIndex(passages, max_edits, 6)
    num_matched = 0
    for trial in range(80):
        noise = "".join(rng.choices("ab字", k=300))
        text = (
            noise[: trial * 3]
            + apply_random_edits(passages[trial % 4], trial % 9, trial)
            + noise[: trial % 7 * 9]
        )
        min_distances = {}
        for passage_id, _, edits in index.matches(
            texts.code_points("\n" * 50 + text + "\n" * 50)
        ):
            min_distances[passage_id] = min(edits, min_distances.get(passage_id, edits))
        distances = [
            edit_distance(passage, text, anywhere=True) for passage in passages
        ]
        assert min_distances == {
            i: edits for i, edits in enumerate(distances) if edits <= max_edits[i]
        }
        num_matched += bool(min_distances)
    assert 30 < num_matched < 80


def test_leaks_are_found_in_blocks_and_dropped(spark):
    long_text = generate_text("long item", 60)
    short_text = "What is two and two?!"
    items = [
        (1, long_text),
        (1, long_text),
        (2, short_text),
        (3, "yes"),
        (4, None),
        (5, ""),
        (None, DUPLICATE_TEXT[:100]),
    ]
    passages = decontamination.split_passages(
        create_local_table(spark, items, {"item_id": "bigint", "text": "string"})
    )
    contaminated_rows = [
        (
            1,
            f"{generate_text(1, 3000)} {long_text.replace('a', 'A').replace(' ', ' \n ')}",
        ),
        (2, long_text[:30] + "##" + long_text[31:]),
        (3, f"{generate_text(3, 30)} {long_text[len(long_text) // 2 :]}"),
        (None, short_text),
    ]
    clean_rows = [
        (4, f"yes {short_text[:11]}"),
        (5, short_text[11:]),
        (1, "the same id"),
    ]
    clean_rows += [row for row in EDGE_CASE_ROWS if row[1] != DUPLICATE_TEXT]
    docs_df = documents(
        spark,
        [
            *contaminated_rows,
            *clean_rows,
            (9007, DUPLICATE_TEXT),
            (9007, DUPLICATE_TEXT),
        ],
    )
    leaks_df = decontamination.find_leaks(docs_df, passages, block_chars=300).cache()
    assert rows(leaks_df, "doc_id", "item_id", "n_passages", "n_found", "edits") == [
        (None, 2, 1, 1, 0),
        (1, 1, 2, 2, 0),
        (2, 1, 2, 2, 2),
        (3, 1, 2, 1, 0),
        (9007, None, 1, 1, 0),
    ]
    assert rows(decontamination.drop_leaks(docs_df, leaks_df)) == rows(
        documents(spark, clean_rows)
    )


def test_finds_best_window_at_any_offset_with_exact_edit_distance():
    # The passage and its corrupted excerpts are synthetic test data.
    rng, num_matched = random.Random(1), 0
    passage = "".join(rng.choices("abc字", k=60))
    index = decontamination.PassageIndex([passage], [3], 6, [30])
    for trial in range(40):
        noise = "".join(rng.choices("abc字", k=20))
        text = (
            noise[:10]
            + apply_random_edits(passage[trial % 25 :][:35], trial % 8, trial)
            + noise[10:]
        )
        distances = [
            edits
            for _, _, edits in index.matches(
                texts.code_points("\n" * 50 + text + "\n" * 50)
            )
        ]
        min_distance = min(
            edit_distance(passage[offset : offset + 30], text, anywhere=True)
            for offset in range(31)
        )
        assert min(distances, default=None) == (
            min_distance if min_distance <= 3 else None
        )
        num_matched += bool(distances)
    assert 10 < num_matched < 40


def test_drops_documents_quoting_part_of_a_benchmark_item(spark):
    # The items and their corrupted quotes are synthetic test data.
    items = [
        (1, generate_text("two passages", 60)),
        (2, generate_text("one passage", 30)),
    ]
    passages = decontamination.split_passages(
        create_local_table(spark, items, {"item_id": "bigint", "text": "string"})
    )
    quotes = [
        text[offset : offset + 80]
        for _, text in items
        for offset in range(len(text) - 79)
    ]
    quotes += [
        apply_random_edits(text[offset : offset + 90], 4, offset)
        for _, text in items
        for offset in range(10, len(text) - 100, 9)
    ]
    contaminated_rows = [
        (n, f"{generate_text(n, 20)} {quote} {generate_text(-n - 1, 20)}")
        for n, quote in enumerate(quotes)
    ]
    clean_rows = [
        (
            -item_id,
            f"{generate_text(item_id, 20)} {text[50:110]} {generate_text(-item_id, 20)}",
        )
        for item_id, text in items
    ]
    docs_df = documents(spark, [*contaminated_rows, *clean_rows])
    decontaminated_df = decontamination.drop_leaks(
        docs_df, decontamination.find_leaks(docs_df, passages)
    )
    assert rows(decontaminated_df) == rows(documents(spark, clean_rows))
