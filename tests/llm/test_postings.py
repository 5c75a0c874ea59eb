"""Test bundled posting lists against a dictionary-based inverted index."""

import random
from collections import defaultdict

import numpy as np

from shoptrail.llm import postings
from shoptrail.sources.scratch import save_scratch_table
from shoptrail.sources.tables import create_local_table


def bundled(spark, input_rows):
    df = create_local_table(
        spark, input_rows, dict.fromkeys(["key", "doc_id", "place"], "bigint")
    ).coalesce(3)
    return postings.bundle_postings(
        df, lambda batches: (np.column_stack(batch.columns) for batch in batches)
    )


def test_later_postings_are_paired_with_earliest_posting_per_key(spark):
    rng = random.Random(0)
    postings_by_key = defaultdict(list)
    keys = [
        key
        for key, size in enumerate([1, 1, 2, 3, 63, 64, 65, 129, 195, 5000], -4)
        for _ in range(size)
    ]
    rng.shuffle(keys)
    input_rows = [
        (key << 60, rng.randint(-20, 20) << 40, rng.randint(0, 30)) for key in keys
    ]
    for key, *posting in input_rows:
        postings_by_key[key].append(posting)
    expected = [
        (key, entry, earliest)
        for key, entries in postings_by_key.items()
        for earliest in [min(entries)]
        for entry in entries
        if entry != earliest
    ]

    recurring_df = save_scratch_table(
        postings.recurring(bundled(spark, input_rows)), "pieces"
    )
    batches = filter(
        len, postings.prepend_earliest_posting(recurring_df, 2).toArrow().to_batches()
    )
    actual = [
        row
        for batch in batches
        for row in zip(
            *(column.tolist() for column in postings.pair_with_earliest(batch, 2))
        )
    ]
    assert sorted(actual) == sorted(expected)
    assert {row.key for row in recurring_df.collect()} == {
        key for key, entries in postings_by_key.items() if len(entries) > 1
    }


def test_hot_key_is_spread_across_many_buckets(spark):
    bundles_df = bundled(
        spark, [(7, doc_id, 0) for doc_id in range(30_000)]
    ).selectExpr("lane", "length(bundle) AS size")
    bucket_sizes = [
        size for _, size in bundles_df.groupBy("lane").sum("size").collect()
    ]
    assert (
        sum(bucket_sizes) == 30_000 * 24 and max(bucket_sizes) < sum(bucket_sizes) / 50
    )
