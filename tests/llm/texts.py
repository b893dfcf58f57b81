"""Text and table helpers for the corpus tests. All text is generated from random syllables."""

import random
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row score size label words key count bucket block position origin found best _salt _group"
).split()

WORDS = [
    "".join(parts)
    for parts in product("bdfgklmnprst", "aeiou", "lmnrs", ["", "a", "ion"])
]


def make_random_text(rng: random.Random, num_words: int) -> str:
    """Return `num_words` random words separated by spaces."""
    return " ".join(rng.choices(WORDS, k=num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return `text` with up to `num_edits` random word substitutions, deletions or insertions."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = rng.choices(
            WORDS, k=rng.randint(0, 1)
        )
    return " ".join(words)


def with_conflicting_columns(df):
    """Return `df` with extra columns whose names collide with the operators' internal columns."""
    return df.selectExpr(
        "*", *[f"'{name}' as `{name}`" for name in [*CONFLICTING_COLUMNS, "odd.name"]]
    )


def run_table_query(query: str, data_dir: str, table_name: str) -> pa.Table:
    """Run a DuckDB query against one table in `data_dir` and return an Arrow table."""
    path = Path(data_dir, f"{table_name}.parquet")
    with duckdb.connect() as connection:
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()
