"""Builders for small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wickline.session import create_small_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    doc_key _doc_key Score label rank weight fingerprint redaction kind start end length offset part match first count
    words directory lot amount original
""".split()
SYLLABLES = "ka lo mi ren tus va sho el ni por da wen".split()


def words(
    rng: random.Random, count: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def prose(rng: random.Random, count: int, syllables: list[str] = SYLLABLES) -> str:
    word_list = words(rng, count, syllables)
    sentences = (
        " ".join(word_list[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def create_documents_df(spark, rows: list, n_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from texts or row dicts. `doc_id` defaults to the zero-based row index."""
    row_dicts = [row if isinstance(row, dict) else {"text": row} for row in rows]
    records = [
        {"doc_id": i, "source": "s", "n_chars": len(row["text"] or "")} | row
        for i, row in enumerate(row_dicts)
    ]
    return create_small_dataframe(spark, records, DOCUMENT_SCHEMA).repartition(
        n_partitions
    )


def make_edge_case_rows(text: str) -> list[dict]:
    """Return rows covering nulls in every column, empty and blank text, a duplicate row, and an id with two texts."""
    null_row = dict.fromkeys(("doc_id", "text", "lang", "source", "n_chars"))
    duplicate_row = {"doc_id": 9003, "text": text}
    blank_rows = [
        {"doc_id": 9000, "text": None},
        {"doc_id": 9001, "text": ""},
        {"doc_id": 9002, "text": " \n\t"},
    ]
    return [
        null_row,
        null_row | {"text": text},
        *blank_rows,
        duplicate_row,
        duplicate_row,
        {"doc_id": 9003, "text": "another text"},
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def create_labels_df(spark, label_col: str, values: list) -> DataFrame:
    rows = [{"doc_id": doc_id, label_col: value} for doc_id, value in enumerate(values)]
    return create_small_dataframe(spark, rows, f"doc_id bigint, {label_col} int")
