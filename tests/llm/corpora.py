"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.runtime import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """anchor arc block bucket component count first gaps home ids kept language length matches offset path piece
point rank row run scores shard slot spans start""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wü zé".split()
_WORDS = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]]


def words(seed: object, num_words: int) -> list[str]:
    return random.Random(str(seed)).choices(_WORDS, k=num_words)


def generate_text(seed: object, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def create_documents_df(
    spark: SparkSession,
    texts: dict[int, str | None],
    lang: str = "en",
    partitions: int = 3,
) -> DataFrame:
    rows = [
        (doc_id, text, lang, "web", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)


def make_edge_case_texts() -> dict[int, str | None]:
    """Return the expected text for each document id in ``create_edge_case_documents_df``."""
    long_text = generate_text("long", 30_000)
    return {
        -(2**63): generate_text("lowest id", 70),
        -1: None,
        0: "",
        1: " \t\r\n\x0b\x0c ",
        2: "word",
        3: "WORD",
        4: generate_text("copied", 120),
        5: generate_text("copied", 120),
        6: generate_text("copied", 120).replace(" ", " \n\t"),
        7: long_text,
        8: "again " * 900,
        9: "x" * 5000,
        10: "naïve café 東京 🙂🙂 \x00 nul line <|endoftext|> "
        + generate_text("unicode", 60),
        11: "zz " + generate_text("rival", 60),
        12: None,
        2**63 - 1: long_text[20_000:21_000],
    }


def create_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Build documents with nulls in every column, empty and long texts, duplicate rows and ids, and column name conflicts."""
    texts = make_edge_case_texts()
    rows = [
        (doc_id, text, None if doc_id % 2 else "en", None, None)
        for doc_id, text in texts.items()
    ]
    rows += [rows[6], rows[6], (None, texts[4], "en", "", 1)]
    rows += [(11, "aa loses", "de", "web", 8), (11, None, None, None, None)]
    extra_columns = {
        name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]
    }
    return (
        create_small_df(spark, rows, DOCUMENT_SCHEMA)
        .withColumns(extra_columns)
        .repartition(3)
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
