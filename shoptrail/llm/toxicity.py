"""Toxicity categories from a classifier chain (Read et al., "Classifier chains for multi-label classification", 2011).

Each link is a logistic regression on the term frequencies of discriminative words and on the probabilities predicted by
earlier links. It is trained on out-of-fold probabilities, so it learns how reliable they are on unseen texts.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    expr,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)

from shoptrail.functions import named
from shoptrail.llm import arrays, texts
from shoptrail.llm.logistic import SparseRows, fit_logistic, predict
from shoptrail.sources.scratch import save_scratch_table

MAX_EXAMPLES = 50_000
VOCABULARY_SIZE = 2048
NUM_FOLDS = 4

# A word's feature saturates at this term frequency, so a single occurrence in a long text has little weight.
FULL_RATE = 1 / 500

# Each example is augmented into several copies with word dropout. Abusive words tend to co-occur, and dropout teaches
# the classifiers that one of them can be enough.
SHOWINGS = 4
SHOWN_SHARE = 0.55

# Minimum G statistic for a word to count as discriminative: one in a thousand neutral words would reach it.
MIN_EVIDENCE = 10.8

# A word must also raise the odds of abuse by this factor. In a large sample even common words differ significantly.
MIN_ODDS_RATIO = 3

_WORD_BITS = 40

# Common abusive English words by category. They are only used to categorise examples already labelled toxic.
CATEGORY_SEEDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "degradation": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}


def targets_from_seed_words(
    flag: str = "toxic", seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS
) -> dict[str, Column]:
    """Build targets from a single binary flag: flagged texts with each category's seed words, then the flag itself."""
    flagged = col(f"labels.{flag}").cast("int") == 1
    seed_matches = {
        name: col("text").rlike(rf"(?iU)\b(?:{'|'.join(words)})\b")
        for name, words in seeds.items()
    }
    return {
        **{name: flagged & has_seed for name, has_seed in seed_matches.items()},
        flag: flagged,
    }


def targets_from_labels(*names: str) -> dict[str, Column]:
    """Build targets from labels that have one 0/1 column per category."""
    return {name: col(f"labels.{name}").cast("int") == 1 for name in names}


class Uses(NamedTuple):
    """Word occurrences in a batch of texts."""

    rows: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray
    """Total number of words in each text."""

    def where(self, mask: np.ndarray) -> "Uses":
        """Filter the occurrences by a boolean mask."""
        return Uses(self.rows[mask], self.words[mask], self.word_counts)

    def within(self, vocabulary: np.ndarray) -> "Uses":
        """Drop out-of-vocabulary words and replace the remaining hashes with vocabulary indices."""
        indices = (
            pc.index_in(self.words, value_set=pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        return self._replace(words=indices).where(indices >= 0)

    def rates(self, width: int = 1 << _WORD_BITS) -> SparseRows:
        """Return the term frequencies of each text, divided by ``FULL_RATE`` and capped at 1."""
        keys = np.sort(self.rows << _WORD_BITS | self.words)
        offsets = arrays.run_offsets(keys)
        rows, words = np.divmod(keys[offsets[:-1]], 1 << _WORD_BITS)
        rates = np.minimum(np.diff(offsets) / self.word_counts[rows] / FULL_RATE, 1)
        return SparseRows(rows, words, rates, (len(self.word_counts), width))


def extract_word_occurrences(column: pa.Array) -> Uses:
    """Tokenise texts into lowercase runs of letters and digits, identifying each word by its hash."""
    data, offsets = texts.as_bytes(pc.utf8_lower(column))
    is_separator = (data < 0x80) & (data - ord("a") >= 26) & (data - ord("0") >= 10)
    # The UTF-8 lead bytes of Latin-1 punctuation, and of general punctuation and symbols.
    for lead_byte, size in ((0xC2, 2), (0xE2, 3)):
        is_separator[np.flatnonzero(data == lead_byte)[:, None] + np.arange(size)] = (
            True
        )
    words = texts.split_words(data, offsets, is_separator)
    hashes = (words.hashes >> (64 - _WORD_BITS)).view(np.int64)
    return Uses(arrays.parent_indices(words.bounds), hashes, np.diff(words.bounds))


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain. Each link holds one weight per word, one per earlier category, then its intercept."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: tuple[np.ndarray, ...]

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Predict probabilities, with one row per text and one column per category."""
        features = (
            extract_word_occurrences(column)
            .within(self.vocabulary)
            .rates(len(self.vocabulary))
        )
        predictions = []
        for weights in self.links:
            predictions.append(predict(features, weights))
            features = features.with_column(predictions[-1])
        return np.column_stack(predictions)

    def scores(self, text: Column | str = "text") -> Column:
        """Return a map from category to probability. Null or empty texts score like texts with no vocabulary words."""
        return map_from_arrays(
            lit(list(self.categories)), texts.vector_column(self.probabilities, text)
        )

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows, unchanged, whose probability for the last category is at most ``threshold``."""
        return documents.where(self.scores()[self.categories[-1]] <= threshold)


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column],
    max_examples: int = MAX_EXAMPLES,
    vocabulary_size: int = VOCABULARY_SIZE,
    num_folds: int = NUM_FOLDS,
) -> ToxicityChain:
    """Fit one classifier per category, in order, on a deterministic sample of at most ``max_examples`` labelled ids.

    ``labels`` has ``doc_id`` and the label columns; rows with a null are ignored. A category is a condition on
    ``text`` and on the struct ``labels``. Examples are deduplicated by id, keeping the maximum labels and text on
    conflict. With no examples every probability is 0.5, so nothing is dropped.
    """
    labels_by_id = (
        labels.dropna().select("doc_id", struct("*").alias("labels")).groupBy("doc_id")
    )
    sample = (
        labels_by_id.agg(*named(labels="max(labels)"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    joined = texts.select_id_and_text(documents).join(broadcast(sample), "doc_id")
    deduped = joined.groupBy("doc_id", "labels").agg(*named(text="max(text)"))
    targets = array(*(condition.cast("double") for condition in categories.values()))
    # Assign duplicate texts to the same fold to prevent label leakage into the held-out rows.
    fold = pmod(xxhash64("text"), lit(num_folds))
    examples = save_scratch_table(
        deduped.select("doc_id", "text", targets.alias("targets"), fold.alias("fold")),
        "examples",
    )
    vocabulary = _select_discriminative_words(examples, vocabulary_size)

    def extract_features(batch: pa.RecordBatch) -> Iterator[dict]:
        tokens = extract_word_occurrences(batch["text"]).within(vocabulary)
        keys = (
            tokens.words.astype(np.uint64)
            + arrays.mix64(batch["doc_id"].to_numpy().view(np.uint64))[tokens.rows]
        )
        for salt in arrays.random_uint64(SHOWINGS, seed=6):
            term_freqs = tokens.where(
                arrays.mix64(keys ^ salt) < SHOWN_SHARE * 2**64
            ).rates()
            offsets = np.searchsorted(term_freqs.rows, np.arange(len(batch) + 1))
            yield {
                "fold": batch["fold"],
                "targets": batch["targets"],
                "words": pa.ListArray.from_arrays(offsets, term_freqs.columns),
                "rates": pa.ListArray.from_arrays(offsets, term_freqs.values),
            }

    # Most non-toxic examples have no vocabulary words and so are identical. Collect only distinct rows with counts.
    schema = "fold int, targets array<double>, words array<int>, rates array<float>"
    encoded = texts.map_slices(examples, extract_features, schema)
    table = (
        encoded.groupBy(encoded.columns)
        .count()
        .withColumn("order", xxhash64("*"))
        .toArrow()
        .sort_by("order")
    )
    words, rates, target_values = (
        pc.list_flatten(table[name]).to_numpy()
        for name in ("words", "rates", "targets")
    )
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["words"]).to_numpy()
    )
    features = SparseRows(rows, words, rates, (len(table), len(vocabulary)))
    target_values = target_values.reshape(-1, len(categories))
    links = fit_links(
        features, target_values, table["fold"].to_numpy(), table["count"].to_numpy()
    )
    return ToxicityChain(tuple(categories), vocabulary, links)


def fit_links(
    features: SparseRows, targets: np.ndarray, folds: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit weights for each column of ``targets``, adding earlier columns' out-of-fold probabilities as features."""
    links = []
    for target in targets.T:
        links.append(fit_logistic(features, target, counts))
        if len(links) < targets.shape[1]:
            out_of_fold_probs = np.zeros(len(target))
            for fold in np.unique(folds):
                weights = fit_logistic(features, target, counts * (folds != fold))
                out_of_fold_probs[folds == fold] = predict(features, weights)[
                    folds == fold
                ]
            features = features.with_column(out_of_fold_probs)
    return tuple(links)


def _select_discriminative_words(examples: DataFrame, size: int) -> np.ndarray:
    """Return the hashes of the words most overrepresented in examples with any positive target, by G statistic."""

    def sum_word_rates(batch: pa.RecordBatch) -> Iterator[dict]:
        rows, words, rates, _ = extract_word_occurrences(batch["text"]).rates()
        flagged = batch["flagged"].to_numpy()[rows]
        words, indices = np.unique(words, return_inverse=True)
        yield {
            "word": words,
            "hits": np.bincount(indices, rates * flagged),
            "uses": np.bincount(indices, rates),
        }

    examples = examples.selectExpr("text", "array_max(targets) AS flagged")
    prior = examples.agg(
        expr("(coalesce(sum(flagged), 0) + 1) / (count(*) + 2)")
    ).first()[0]
    partials = texts.map_slices(
        examples,
        sum_word_rates,
        "word bigint, hits double, uses double",
        4 * texts.SLICE_BYTES,
    )
    totals = partials.groupBy("word").agg(
        *named(hits="sum(hits)", uses="sum(uses)", misses="sum(uses - hits)")
    )
    g_statistic = f"round(2 * (hits * ln(hits / uses / {prior}D) + coalesce(misses * ln(misses / uses / {1 - prior}D), 0)), 6)"
    candidates = totals.where(
        f"hits > misses * {MIN_ODDS_RATIO * prior / (1 - prior)}D"
    )
    candidates = candidates.selectExpr("word", f"{g_statistic} AS evidence")
    top_words = (
        candidates.where(f"evidence >= {MIN_EVIDENCE}")
        .orderBy(desc("evidence"), "word")
        .limit(size)
    )
    return np.array([word for word, _ in top_words.collect()], np.int64)
