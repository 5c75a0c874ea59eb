"""Test tokenisation, sequence packing and token files against the reference tokenizer."""

import zlib
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from shoptrail.errors import MissingInputError
from shoptrail.llm import grammar, packing, token_files, tokens
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import rows

BYTES = tokens.get_vocabulary_path("byte_bpe_50k.json")
WORDS = tokens.get_vocabulary_path("word_bpe_49k.json")
FRAGMENTS = [
    *"aZs1.,!'<_ \n\t\r\x0b\x1c\x00é́\u0085  ᠎  　Σİ字😀",
    "'ll",
    "<|endoftext|>",
]


def reference_token_ids(
    vocabulary: str, texts: list[str | None], eos_id: int
) -> list[np.ndarray]:
    encodings = Tokenizer.from_file(vocabulary).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, eos_id], "<u4") for encoding in encodings]


@pytest.mark.parametrize("vocabulary", [BYTES, WORDS])
def test_word_cache_preserves_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 150_000)
    encoder = tokens.CachingEncoder(Path(vocabulary).read_text())
    rng = np.random.default_rng(0)
    assert encoder.cuts_words
    for _ in range(8):
        texts = [
            "".join(FRAGMENTS[n] for n in rng.integers(len(FRAGMENTS), size=size % 14))
            for size in range(2000)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        for (start, end), expected, text in zip(
            pairwise(offsets),
            reference_token_ids(vocabulary, texts, 0),
            texts,
            strict=True,
        ):
            assert ids[start:end].tolist() == expected[:-1].tolist(), repr(text)


def test_encodes_whole_texts_when_word_splitting_is_unsupported():
    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = tokens.CachingEncoder(tokenizer.to_str())
    assert not encoder.cuts_words
    assert (
        encoder.encode(pa.array(["one,two\nthree"]))[0].tolist()
        == tokenizer.encode("one,two\nthree").ids
    )


@given(st.lists(st.integers(1, 16)))
def test_chunks_are_placed_by_best_fit(lengths):
    sequences = packing.OpenSequences(16)
    remaining_capacity = defaultdict(lambda: 16)
    for length in lengths:
        best_fit = min(
            [
                16,
                *(
                    capacity
                    for capacity in remaining_capacity.values()
                    if capacity >= length
                ),
            ]
        )
        sequence_id, offset = sequences.place(length)
        assert remaining_capacity[sequence_id] == best_fit == 16 - offset
        remaining_capacity[sequence_id] -= length


@pytest.mark.parametrize("groups", [1, 3])
def test_packing_preserves_all_tokens_in_dense_contiguous_sequences(spark, groups):
    input_rows = [*((n, generate_text(n, n % 70)) for n in range(600)), *EDGE_CASE_ROWS]
    packed_df = packing.pack(
        packing.tokenise_and_chunk(documents(spark, input_rows), WORDS, 1, 256),
        groups,
        256,
    ).cache()
    expected = [
        (
            doc_id,
            start // 256,
            start,
            len(ids[start : start + 256]),
            ids[start : start + 256].tobytes(),
        )
        for (doc_id, _), ids in zip(
            input_rows, reference_token_ids(WORDS, [text for _, text in input_rows], 1)
        )
        for start in range(0, len(ids), 256)
    ]
    assert rows(packed_df, "doc_id", "piece", "start", "length", "ids") == sort_rows(
        expected
    )

    sequence_bytes = defaultdict(bytes)
    for sequence_id, offset, ids in rows(packed_df, "sequence_id", "offset", "ids"):
        assert len(sequence_bytes[sequence_id]) == 4 * offset
        sequence_bytes[sequence_id] += ids
    assert max(map(len, sequence_bytes.values())) == 4 * 256
    assert (
        len(sequence_bytes) <= 1.01 * sum(chunk[3] for chunk in expected) / 256 + groups
    )
    assert (
        dict(rows(packing.assemble_sequences(packed_df), "sequence_id", "ids"))
        == sequence_bytes
    )


def test_long_documents_are_packed_in_multiple_groups_using_metadata_only(
    spark, monkeypatch
):
    def pack_spy(chunks_df, groups, capacity):
        assert "ids" not in chunks_df.columns and groups > 1
        return original_pack(chunks_df, groups, capacity)

    original_pack = packing.pack
    docs_df = documents(spark, EDGE_CASE_ROWS)
    monkeypatch.setattr(packing, "pack", pack_spy)
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 300)
    packed_df = packing.pack_documents(docs_df, WORDS, 1, 256).cache()
    chunks_df = packing.tokenise_and_chunk(docs_df, WORDS, 1, 256)
    assert rows(packed_df, *chunks_df.columns) == rows(chunks_df)
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert sequence_lengths[sequence_id] == offset <= 256 - length
        sequence_lengths[sequence_id] += length


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 70_000]), min_size=1, max_size=80),
    st.integers(1, 30),
    st.data(),
)
def test_grammar_compression_round_trips_any_range(pattern, repeats, data):
    ids = np.array(pattern * repeats, "<u4")
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    assert (
        grammar.compress(ids, min_count=2).expand(start, stop).tolist()
        == ids[start:stop].tolist()
    )


def test_grammar_compresses_repeats_and_widens_symbol_dtype_when_needed():
    for ids, symbol_limit in (np.zeros(100_000, "<u4"), 100), (
        np.tile(np.arange(60_000, dtype="<u4"), 8),
        240_000,
    ):
        compressed = grammar.compress(ids)
        assert len(compressed.sequence) + compressed.rules.size < symbol_limit
        np.testing.assert_array_equal(compressed.expand(0, len(ids)), ids)
    assert compressed.sequence.itemsize == 4


def test_token_files_round_trip_all_documents_in_id_order(spark, tmp_path):
    input_rows = [
        *((n * 37 % 500, generate_text(n % 50, 60)) for n in range(500)),
        *EDGE_CASE_ROWS,
    ]
    token_files.write_tokens(
        documents(spark, input_rows), str(tmp_path), BYTES, 0, shard_tokens=20_000
    )
    actual = rows(
        token_files.read_tokens(spark, str(tmp_path)),
        "start",
        "doc_id",
        "n_tokens",
        "ids",
    )
    expected = zip(
        input_rows, reference_token_ids(BYTES, [text for _, text in input_rows], 0)
    )
    assert sort_rows(
        (doc_id, size, zlib.crc32(ids)) for _, doc_id, size, ids in actual
    ) == sort_rows((doc_id, len(ids), zlib.crc32(ids)) for (doc_id, _), ids in expected)
    assert [row[1:2] for row in actual] == sort_rows(row[:1] for row in input_rows)
    assert [row[0] for row in actual] == [0, *accumulate(row[2] for row in actual[:-1])]

    rows_in_range = rows(
        token_files.read_tokens(spark, str(tmp_path), (130, 260)),
        "start",
        "doc_id",
        "n_tokens",
        "ids",
    )
    assert rows_in_range == [
        row for row in actual if row[1] is not None and 130 <= row[1] <= 260
    ]


def test_start_offsets_are_contiguous_across_write_tasks(spark, tmp_path, settings):
    settings("spark.sql.adaptive.enabled", False)
    token_files.write_tokens(
        documents(spark, [(doc_id, "a b") for doc_id in range(50)]),
        str(tmp_path),
        BYTES,
        0,
    )
    assert rows(token_files.read_tokens(spark, str(tmp_path)), "doc_id", "start") == [
        (n, 3 * n) for n in range(50)
    ]


def test_incomplete_token_files_raise_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError):
        token_files.read_tokens(spark, str(tmp_path))
