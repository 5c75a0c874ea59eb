"""Tokenise text with a ``tokenizers`` vocabulary file, caching the token ids of each distinct word per worker."""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shoptrail.llm import arrays, texts

SLICE_BYTES = 6 << 20
CACHE_BYTES = 48 << 20
WORDS_PER_CALL = 512

# Second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_BLANK_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]

_PROBE = "It's  a\ttest \n\n of 1234 Élan é   字 end \r\n" + " ".join(
    f"in{char}s a{char}{char}\n{char}" for char in string.punctuation
)

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(spark: SparkSession, vocabulary: str, end_id: int) -> Encoder:
    """Build an executor-side function that returns token ids and per-text offsets, appending ``end_id`` to each text.

    The vocabulary file is read once on the driver and broadcast, so executors do not need access to it.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(vocabulary).read_text(encoding="utf-8")}
    )

    def encode(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Workers reuse their copy of a broadcast across tasks, so storing the encoder there preserves its word cache.
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(worker_state["definition"])
        ids, offsets = worker_state["encoder"].encode(column)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    return encode


class CachingEncoder:
    """Tokenizer wrapper that produces identical token ids several times faster by caching them per word.

    Texts are split at word boundaries, which no token can span if the tokenizer pre-tokenises into words. If splitting
    a probe text this way changes its token ids, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        reserved = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._is_mark = np.isin(
            np.arange(256),
            [ord(char) for char in string.punctuation if char not in reserved],
        )
        self._forget()
        probe = pa.array([_PROBE])
        self.cuts_words = np.array_equal(
            self._encode_by_word(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of all texts and their per-text offsets."""
        return (
            self._encode_by_word(column)
            if self.cuts_words
            else self._encode_whole(column)
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids, self._bounds = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _encode_whole(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [], []
        for start in range(0, len(column), WORDS_PER_CALL):
            batch = column[start : start + WORDS_PER_CALL].to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                sizes.append(len(encoding))
        return np.array(ids, "<u4"), arrays.sizes_to_offsets(sizes)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find split offsets: text boundaries, whitespace after non-whitespace, and punctuation after ASCII letters."""
        is_letter = (data | 32) - ord("a") < 26
        is_split = np.zeros(len(data) + 1, dtype=bool)
        is_split[1:-1] = texts.is_whitespace(data[1:]) & (data[:-1] > ord(" "))
        multibyte_ends = np.flatnonzero(is_split[1:] & (data >= 0x80))
        is_split[multibyte_ends + 1] = ~np.isin(
            data[multibyte_ends - 1], _WIDE_BLANK_BYTES
        )
        after_letter = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & ~is_split[1:-1]) + 1
        )
        is_split[after_letter] = self._is_mark[data[after_letter]]
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses first."""
        if self._words.nbytes + self._ids.nbytes + self._bounds.nbytes > CACHE_BYTES:
            self._forget()
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids, offsets = self._encode_whole(words.take(misses).cast(pa.large_string()))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _encode_by_word(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = texts.as_bytes(column)
        splits = self._cuts(data, offsets)
        words = texts.as_binary(data, splits).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = self._bounds[cache_indices]
        sizes = (self._bounds[cache_indices + 1] - starts)[word_indices]
        return (
            self._ids[arrays.ranges(starts[word_indices], sizes)],
            arrays.sizes_to_offsets(sizes)[np.searchsorted(splits, offsets)],
        )
