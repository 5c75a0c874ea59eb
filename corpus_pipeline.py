"""Pipeline that turns raw documents into packed training sequences.

Drops toxic, near-duplicate and benchmark-contaminated documents, redacts credentials, and packs the remaining text.
Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the labels and the benchmark. All stages except
the last preserve their input columns. Null text is treated as empty and passes every filter, and empty input produces
empty output. See each operator for its handling of null and duplicate ids.

:func:`run` returns the packing plan. :func:`build`, also exposed as this script's CLI, writes the sequences.
"""

import argparse
import json
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shoptrail.errors import InputError
from shoptrail.llm import decontamination, minhash, queries, secret_scan, stages
from shoptrail.session import session_builder
from shoptrail.sources.scratch import save_scratch_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled documents in ``sf_dir``."""
    return queries.toxicity_chain(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on five-word shingles at a similarity threshold of 0.8, keeping the lowest id per cluster."""
    return minhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, allowing an edit distance of up to 10% of its length."""
    passages = decontamination.split_passages(queries.table(spark, sf_dir, "benchmark"))
    return decontamination.drop_leaks(docs, decontamination.find_leaks(docs, passages))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials except widely copied examples, and recompute ``n_chars``."""
    redacted = secret_scan.redact_secrets(docs, secret_scan.find_secrets(docs))
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a sequence of at most 4,096 tokens."""
    return queries.packing_plan(docs)


def assemble_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack as in :func:`pack_sequences`, but return one row per sequence with its token ids."""
    return queries.training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_scratch_table(stage(spark, docs, sf_dir), name)
    return docs


def build(spark: SparkSession, data_dir: str, output: str) -> dict[str, dict]:
    """Write each filter's result and the training sequences to ``output``, resuming an interrupted build."""
    return stages.save_stages(
        spark, [*STAGES[:-1], ("sequences", assemble_sequences)], data_dir, output
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run :func:`build`, print each stage's table and row counts, and return the exit code."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with the documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder of all results; finished stages are not repeated",
    )
    args = parser.parse_args(argv)
    try:
        report = build(
            session_builder("shoptrail-corpus").getOrCreate(), args.input, args.output
        )
    except InputError as error:
        print(error, file=sys.stderr)
        return 1
    print(json.dumps(report, indent=2))
    return 0


if __name__ == "__main__":
    sys.exit(main())
