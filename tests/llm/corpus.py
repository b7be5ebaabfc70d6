"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sé", "vor", "na", "ül", "dash"]
VOCABULARY = [
    a + b + c for a in ["", *_SYLLABLES] for b in _SYLLABLES for c in _SYLLABLES
]

# Names that the operators use for their intermediate and output columns.
_CONFLICTING_COLUMNS = (
    "row_key digest size spans words matches cut score count start set_id tokens rule stats cohort distance "
    "carried_0 carried_3 TEXT n_words length ids payload"
).split()


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, unusual characters, very long texts and words, and duplicate rows and IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f "),
        (903, "one"),
        (904, "ONE"),
        (905, "a b   c\x00d \U0001f68b İ K ΑΣ"),
        (906, generate_text(906, 30_000)),
        (907, "x" * 70_000),
        (908, generate_text(908, 60)),
        (908, generate_text(908, 60)),
        (908, generate_text(909, 60)),
        (None, generate_text(909, 60)),
        (None, generate_text(910, 60)),
        (None, None),
        (-(2**63), generate_text(911, 60)),
        (2**63 - 1, generate_text(911, 60)),
    ]


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document]
) -> DataFrame:
    return spark.createDataFrame(list(documents), "doc_id long, text string").coalesce(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, one with a dotted name, and two with the same name."""
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in [*_CONFLICTING_COLUMNS, "odd.name", "twice", "twice"]
        ),
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples, matching names exactly so other columns cannot interfere."""
    return Counter(tuple(row[column] for column in columns) for row in df.collect())
