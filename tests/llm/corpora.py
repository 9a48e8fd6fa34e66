"""Helpers for building small test corpora. All generated text is synthetic."""

import random

import pyarrow.parquet as pq

from captionmill.sources.catalog import table_path
from tests.tables import create_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score words Row_Key document ids removed kept_bytes starts count n_words kept licenses rejected component "
    "contaminated input0 host digest _size a.b"
).split()


def generate_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "ka lo mi ner sut vo pa ri zen dul fe gam",
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by random tokens."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def create_docs_df(spark, texts):
    """Create a DataFrame from ``{doc_id: text}``, or from a sequence of texts with IDs starting at 0."""
    return create_df(
        spark,
        DOCS_SCHEMA,
        list(texts.items() if isinstance(texts, dict) else enumerate(texts)),
    )


def with_conflicting_columns(docs_df):
    return docs_df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def assert_columns_preserved(result_df, *overwritten_columns: str) -> None:
    """Assert that column names are unique and, of the conflicting columns, exactly ``overwritten_columns`` changed."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    rows = result_df.collect()
    assert rows and all(
        (row[name] == "mine") == (name not in overwritten_columns)
        for row in rows
        for name in CONFLICTING_COLUMNS
    )


def read_column_by_key(data_dir: str, table: str, column: str) -> dict:
    """Read ``column`` into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(table_path(data_dir, table))
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
