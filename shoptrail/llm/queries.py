"""Predefined corpus jobs. Each takes a session and a directory containing the ``TABLES``, and processes full texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shoptrail.llm import (
    decontamination,
    exact_repeats,
    minhash,
    packing,
    passages,
    quality,
    secret_scan,
    texts,
    token_files,
    tokens,
    toxicity,
)
from shoptrail.sources.scratch import create_scratch_folder

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

# Vocabulary file and end-of-document token id used for sequence packing.
SEQUENCE_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_END_ID = 1

# Holdout split: one third of the documents is excluded from classifier training and used to measure accuracy.
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``TABLES`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality score, predicted label and holdout flag for each document."""
    documents = table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        documents.where(f"NOT {IS_HELD_OUT}"), table(spark, data_dir, "labels")
    )
    scored = documents.select(
        "doc_id", expr(IS_HELD_OUT).alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", expr("int(score >= 0.5)"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that have a near-duplicate in a document with a lower id."""
    matches = passages.find_passages(table(spark, data_dir, "documents"))
    return matches.select(
        "doc_id",
        "source_doc_id",
        "start_word",
        "end_word",
        "source_start_word",
        "similarity",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 85% shingle similarity and flag the document to keep in each group."""
    return minhash.find_duplicate_groups(
        table(spark, data_dir, "documents"), similarity=0.85
    ).drop("doc_key")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of any repeated 400-byte substring and return per-document counts and checksums."""
    documents = table(spark, data_dir, "documents")
    changes = exact_repeats.find_repeats(documents, keep_first=False)
    changes = changes.selectExpr(
        "doc_id",
        "doc_key",
        "n_removed",
        "size(spans) AS n_spans",
        "sha2(kept, 256) AS cut",
    )
    originals = texts.with_doc_key(documents).selectExpr(
        "*", "octet_length(text) AS size", "sha2(text, 256) AS uncut"
    )
    return texts.join_by_document(originals, changes, "left").selectExpr(
        "doc_id",
        "bigint(size) AS n_bytes",
        "coalesce(n_removed, 0L) AS n_removed",
        "coalesce(n_spans, 0L) AS n_spans",
        "coalesce(cut, uncut) AS kept_sha256",
    )


def toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ToxicityChain:
    """Fit a classifier chain (insults and degradation, then toxicity) on the labelled documents."""
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic")
    return toxicity.fit_chain(
        table(spark, data_dir, "documents"), labels, toxicity.targets_from_seed_words()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity flag, overall score and per-category scores for each document."""
    scores = toxicity_chain(spark, data_dir).scores().alias("scores")
    scored = table(spark, data_dir, "documents").select("doc_id", scores)
    return scored.selectExpr(
        "doc_id",
        "scores.toxic > 0.5 AS toxic",
        "scores.toxic AS score",
        *(
            f"scores.{category} AS {category}_score"
            for category in toxicity.CATEGORY_SEEDS
        ),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing benchmark passages, with the matching item and edit distance."""
    benchmark_passages = decontamination.split_passages(
        table(spark, data_dir, "benchmark")
    )
    return decontamination.find_leaks(
        table(spark, data_dir, "documents"), benchmark_passages
    ).drop("text_md5")


def packing_plan(documents: DataFrame) -> DataFrame:
    """Return each document chunk's position in the 4,096-token sequences, with a checksum instead of its token ids."""
    chunks = packing.tokenise_and_chunk(
        documents, tokens.get_vocabulary_path(SEQUENCE_VOCABULARY), SEQUENCE_END_ID
    )
    chunk_metadata = chunks.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
    )
    return packing.pack(chunk_metadata, packing.compute_group_count(documents))


def training_sequences(documents: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences and return one row per sequence with its token ids."""
    vocabulary = tokens.get_vocabulary_path(SEQUENCE_VOCABULARY)
    return packing.assemble_sequences(
        packing.pack_documents(documents, vocabulary, SEQUENCE_END_ID)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`packing_plan` for all documents."""
    return packing_plan(table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token files, then read back each document's offset, token count and checksum."""
    location = create_scratch_folder(spark, "token-files")
    vocabulary = tokens.get_vocabulary_path("byte_bpe_50k.json")
    token_files.write_tokens(
        table(spark, data_dir, "documents"), location, vocabulary, end_id=0
    )
    return token_files.read_tokens(spark, location).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base pattern matches, plus likely live secrets as spans of kind ``owned``.

    Spans are formatted as ``kind:start:end`` and ordered by start, then kind. ``base_sha256`` hashes the base spans.
    """
    documents = table(spark, data_dir, "documents")
    kinds_sql = ", ".join(f"'{kind}'" for kind in [*secret_scan.BASE_PATTERNS, "owned"])

    def build_spans_sql(condition: str, kind: str, start: str) -> str:
        fields = f"{start} AS start, array_position(array({kinds_sql}), {kind}) AS rank, f.end AS end, {kind} AS kind"
        return f"array_distinct(transform(filter(findings, f -> {condition}), f -> struct({fields})))"

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform(array_sort({spans}), s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"

    base_spans = build_spans_sql("f.kind != 'opaque'", "f.kind", "f.start")
    owned_spans = build_spans_sql("f.verdict = 'owned'", "'owned'", "f.value_start")
    return secret_scan.with_findings(
        documents, secret_scan.find_secrets(documents), ["doc_id"]
    ).selectExpr(
        "document.doc_id",
        *(
            f"bigint(size(filter(findings, f -> f.kind = '{kind}'))) AS n_{kind}"
            for kind in secret_scan.BASE_PATTERNS
        ),
        f"sha2({format_spans_sql(base_spans)}, 256) AS base_sha256",
        f"{format_spans_sql(f'concat({base_spans}, {owned_spans})')} AS spans",
        f"bigint(size({owned_spans})) AS n_owned",
        "bigint(size(filter(findings, f -> f.verdict = 'example'))) AS n_examples",
    )
