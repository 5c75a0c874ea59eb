"""Test the corpus pipeline end to end, and every built-in corpus job on empty tables."""

import json
from functools import partial

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shoptrail.errors import InputError, MissingInputError
from shoptrail.llm import fingerprints, queries, stages, tokens
from shoptrail.session import run_concurrently
from shoptrail.sources.scratch import save_scratch_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    replace_random_words,
)
from tests.support import rows


def write_tables(spark, data_dir, **tables) -> str:
    for name, schema in queries.TABLES.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("no-documents"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The toxic text and the credential are synthetic test data.
    clean = [*((n, generate_text(n, 80)) for n in range(60)), *EDGE_CASE_ROWS]
    toxic = [(n, f"{generate_text(n, 40)} you idiot") for n in range(100, 120)]
    duplicates = [
        (200, generate_text(5, 80)),
        (201, replace_random_words(generate_text(6, 80), 1, 0)),
    ]
    contaminated = [(300, f"{generate_text(300, 50)} {generate_text('item', 25)}")]
    secret_row = (400, "log in with password=h7Gk29sLq0Zx today")
    input_rows = [*clean, *toxic, *duplicates, *contaminated, secret_row]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[(doc_id, text, None, None, None) for doc_id, text in input_rows],
        labels=[(n, None, int(n >= 100)) for n in range(112)],
        benchmark=[(1, generate_text("item", 25))],
    )
    expected_by_stage = [
        [*clean, *duplicates, *contaminated, secret_row],
        [*clean, *contaminated, secret_row],
        [*clean, secret_row],
        [*clean, (400, "log in with password=[SECRET] today")],
    ]
    docs_df = documents(spark, input_rows).selectExpr(
        "*", "string(null) AS lang", "0L AS n_chars"
    )
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        previous_df = docs_df
        docs_df = save_scratch_table(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == previous_df.dtypes
        assert rows(docs_df, "doc_id", "text") == sort_rows(expected), name
    assert docs_df.where("NOT n_chars <=> length(text)").isEmpty()
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert rows(packed_df.where("piece = 0"), "doc_id") == rows(docs_df, "doc_id")


def test_cli_saves_token_ids_of_retained_documents(spark, tmp_path, capsys):
    retained_docs = {n: generate_text(n, 60) for n in range(5)}
    input_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*retained_docs.items(), (9, generate_text("item", 25))]
    ]
    data_dir = write_tables(
        spark,
        tmp_path / "in",
        documents=input_rows,
        benchmark=[(1, generate_text("item", 25))],
    )
    assert (
        corpus_pipeline.main(
            ["--input", f"{data_dir}/absent", "--output", f"{tmp_path}/out"]
        )
        == 1
    )
    assert (
        corpus_pipeline.main(["--input", data_dir, "--output", f"{tmp_path}/out"]) == 0
    )
    report = json.loads(capsys.readouterr().out)
    assert [
        (metrics["rows_in"], metrics["rows_out"]) for metrics in report.values()
    ] == [(6, 6), (6, 6), (6, 5), (5, 5), (5, 1)]

    (sequence,) = stages.read_stage(spark, f"{tmp_path}/out", "sequences").collect()
    tokenizer = Tokenizer.from_file(
        tokens.get_vocabulary_path(queries.SEQUENCE_VOCABULARY)
    )
    chunks = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
    expected = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in retained_docs.items()
    }
    assert {
        doc_id: chunk.tolist() for doc_id, chunk in zip(sequence.doc_ids, chunks)
    } == expected


def test_resumed_build_reruns_only_incomplete_stages(spark, tmp_path, nothing):
    input_dir = write_tables(
        spark,
        tmp_path / "in",
        documents=[(n, "text", None, None, None) for n in range(9)],
    )
    output_dir, started_stages = f"{tmp_path}/out", []

    def make_filter_stage(name, condition):
        def run_stage(session, docs_df, data_dir):
            started_stages.append(name)
            return docs_df.where(condition)

        return name, run_stage

    even_stage = make_filter_stage("even", "doc_id % 2 = 0")
    small_stage = make_filter_stage("small", "doc_id < 5")
    failing_stage = make_filter_stage(
        "small", "assert_true(doc_id < 8, 'stopped midway') IS NULL"
    )
    with pytest.raises(Exception, match="stopped midway"):
        stages.save_stages(spark, [even_stage, failing_stage], input_dir, output_dir)
    with pytest.raises(MissingInputError):
        stages.read_stage(spark, output_dir, "small")

    report = stages.save_stages(
        spark, [even_stage, small_stage], f"{input_dir}/", output_dir
    )
    assert started_stages == ["even", "small", "small"]
    assert [
        (metrics["rows_in"], metrics["rows_out"]) for metrics in report.values()
    ] == [(9, 5), (5, 3)]
    assert rows(stages.read_stage(spark, output_dir, "small"), "doc_id") == [
        (0,),
        (2,),
        (4,),
    ]
    for other_stages, other_input_dir in ([small_stage], input_dir), (
        [even_stage, small_stage],
        nothing,
    ):
        with pytest.raises(InputError, match="other input"):
            stages.save_stages(spark, other_stages, other_input_dir, output_dir)


def test_empty_tables_produce_empty_results(spark, nothing):
    jobs = [
        corpus_pipeline.run,
        queries.quality_scores,
        queries.repeated_passages,
        queries.near_duplicate_groups,
        queries.benchmark_leaks,
        queries.packed_sequences,
        queries.token_file_index,
        queries.toxicity_scores,
        queries.secret_spans,
        queries.repeated_bytes,
        lambda session, data_dir: fingerprints.group_by_edit_distance(
            queries.table(session, data_dir, "documents")
        ),
    ]
    results = run_concurrently(
        spark,
        *(partial(lambda job: job(spark, nothing).collect(), job) for job in jobs),
    )
    assert results == [[]] * len(jobs)
