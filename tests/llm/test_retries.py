"""Test that a task retried after executor loss sends each posting to the same partition as its first attempt."""

import pytest

from shoptrail.llm import exact_repeats, passages, postings
from shoptrail.sources.scratch import save_scratch_table
from shoptrail.sources.tables import create_local_table
from tests.llm.corpus import documents, generate_text
from tests.support import rows


class PostingsCaptured(Exception):
    """Raised to abort an operator once it has defined its postings DataFrame."""


def test_passage_numbering_is_independent_of_fetch_order(spark):
    columns = {
        "doc_id": "bigint",
        "doc_key": "bigint",
        "first": "int",
        "last": "int",
        "text": "string",
    }
    excerpts = [
        (1, 7, first, first + 2, generate_text("refrain", 52))
        for first in (0, 100, 200)
    ]

    def collect_postings(input_rows):
        df = create_local_table(spark, input_rows, columns).coalesce(1)
        return rows(
            passages.build_passage_postings(
                df, df.where("first = 100"), passages.PassageConfig()
            )
        )

    baseline = collect_postings(excerpts)
    assert len(baseline) == 6 and baseline == collect_postings(excerpts[::-1])


def test_passage_bundling_is_independent_of_fetch_order(spark):
    columns = {
        "doc_id": "bigint",
        "doc_key": "bigint",
        "first": "int",
        "last": "int",
        "text": "string",
    }
    excerpts = [
        (1, 7, first, first + 2, generate_text("refrain", 52))
        for first in range(0, 20_000, 100)
    ]

    def collect_bundles(input_rows):
        df = create_local_table(spark, input_rows, columns).coalesce(1)
        return rows(
            passages.build_passage_postings(
                df, df.where("first = 100"), passages.PassageConfig(), bundled=True
            )
        )

    baseline = collect_bundles(excerpts)
    assert len(baseline) > 3 and baseline == collect_bundles(excerpts[::-1])


@pytest.mark.parametrize(
    "operator", [passages.find_passages, exact_repeats.find_repeats]
)
def test_documents_are_materialised_before_indexing_only_if_order_depends_on_shuffle(
    spark, monkeypatch, operator
):
    def capture_and_abort(postings_df):
        raise PostingsCaptured(set(postings_df.inputFiles()))

    def get_postings_input_files(df):
        with pytest.raises(PostingsCaptured) as exc_info:
            operator(df)
        return exc_info.value.args[0]

    monkeypatch.setattr(postings, "recurring", capture_and_abort)
    stored_df = save_scratch_table(
        documents(spark, [(n, generate_text(n, 90)) for n in range(6)]), "documents"
    )
    assert get_postings_input_files(stored_df.where("doc_id > 0")) == set(
        stored_df.inputFiles()
    )
    materialised_files = get_postings_input_files(stored_df.repartition("source"))
    assert materialised_files and materialised_files.isdisjoint(stored_df.inputFiles())
