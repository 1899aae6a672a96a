"""Helpers for building small test corpora. All text is generated from random syllables."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from requestlake import llm
from requestlake.session import create_literal_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at".split(),
    "de": "sch ung keit ge zu ä ö ü pf tz".split(),
    "es": "ción os as ue ñ ado rr ll í ja".split(),
}

# Names that collide with the operators' intermediate columns, plus some that need quoting.
CLASHING_NAMES = [
    "key",
    "row",
    "count",
    "label",
    "block",
    "digest",
    "host",
    "first",
    "a.b",
    "_x`y",
]
CLASHING_NAMES += ["_key", "__KEY", "_fields", "_cuts", "_host", "_template", "_lane"]


def words(seed, count: int, lang: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(count)
    ]


def generate_text(seed, num_sentences: int, lang: str = "en", length: int = 8) -> str:
    """Generate `num_sentences` sentences of `length` words each."""
    sentences = (words(f"{seed}/{n}", length, lang) for n in range(num_sentences))
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def documents(spark: SparkSession, texts: Iterable[str | None | tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs, or from texts numbered from 0."""
    rows = [
        entry if isinstance(entry, tuple) else (n, entry)
        for n, entry in enumerate(texts)
    ]
    return create_literal_df(spark, rows, "doc_id long, text string")


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, "page_id long, url string, html string")


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CLASHING_NAMES, *extra_names]}
    )


def assert_clashing_columns_preserved(result: DataFrame) -> None:
    table = result.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    assert {value for name in CLASHING_NAMES for value in table[name].to_pylist()} == {
        "mine"
    }


def run_sql(name: str, data_dir: Path) -> pa.Table:
    """Run a query from the package's `sql` directory in DuckDB on the corpus in `data_dir`."""
    statement = (Path(llm.__file__).parent / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        return connection.sql(statement).to_arrow_table()
