"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.sources.tables import create_local_table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "a b anchor component_id count doc_key document end findings first fold group kept key label labels length offset "
    "owner part piece rank repeat row_key score sequence_id start text_md5"
).split()


def words(seed: object, count: int) -> list[str]:
    """Generate random words, some containing non-ASCII letters."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def generate_text(seed: object, count: int) -> str:
    """Return the output of :func:`words` joined with spaces."""
    return " ".join(words(seed, count))


def replace_random_words(text: str, num_words: int, seed: object) -> str:
    """Replace ``num_words`` randomly chosen words in the text."""
    result = text.split()
    for index, word in zip(
        random.Random(str(seed)).sample(range(len(result)), num_words),
        words(("new", seed), num_words),
    ):
        result[index] = word
    return " ".join(result)


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    """Apply ``num_edits`` random character insertions, deletions or substitutions to the text."""
    rng = random.Random(str(seed))
    for _ in range(num_edits):
        index, (inserted, num_deleted) = rng.randrange(len(text)), rng.choice(
            [("x", 0), ("", 1), ("y", 1)]
        )
        text = text[:index] + inserted + text[index + num_deleted :]
    return text


def edit_distance(left: str, right: str, anywhere: bool = False) -> int:
    """Return the Levenshtein distance from ``left`` to ``right``, or to its closest substring if ``anywhere`` is set."""
    row = [0] * (len(right) + 1) if anywhere else list(range(len(right) + 1))
    for left_char in left:
        previous_row, row = row, [row[0] + 1]
        for index, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[index] + (left_char != right_char),
                    previous_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def split(text: str | None) -> list[bytes]:
    """Tokenise on ASCII whitespace, lowercasing only ASCII letters."""
    return (text or "").encode().lower().split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples, adding all ``CONFLICTING_COLUMN_NAMES`` columns."""
    schema = {"doc_id": "bigint", "text": "string", "source": "string"}
    df = create_local_table(spark, [(*row, None)[:3] for row in rows], schema)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    ).coalesce(3)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of :func:`tests.support.rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


DUPLICATE_TEXT = generate_text("twin", 90)

EDGE_CASE_ROWS = [
    (-(2**63), generate_text("lowest id", 70)),
    (2**63 - 1, generate_text("highest id", 70)),
    (None, generate_text("no id", 80)),
    (None, None),
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "Two  WORDS"),
    (9005, "😀 日本語   é\x00 <|endoftext|> İ"),
    (9006, generate_text("very long", 60_000)),
    (9007, DUPLICATE_TEXT),
    (9007, DUPLICATE_TEXT),
    (9008, generate_text("one id", 60)),
    (9008, generate_text("two texts", 60)),
]
