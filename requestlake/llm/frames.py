"""Helpers for adding computed columns to DataFrames with arbitrary existing column names."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, explode, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from requestlake.llm.memory import releases_memory
from requestlake.llm.text import iter_chunks
from requestlake.operators.skew import hot_keys, skew_join


def utf8(column: str) -> Column:
    """Cast a text column to UTF-8 bytes."""
    return col(column).cast("string").cast("binary").alias(column)


def document_key(text_hash: Column | None = None) -> Column:
    """Build a key that identifies and sorts documents by `doc_id` (nulls last), then text hash.

    Rows that match on both are treated as the same document. Pass `text_hash` if the text column
    is no longer available.
    """
    return F.struct(
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("id"),
        (F.hash("text") if text_hash is None else text_hash).alias("variant"),
    )


def join_by_document(docs_df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join `docs_df` to `lookup_df`, whose `key` column is a `document_key`, using `skew_join`.

    A key can only be hot if its `doc_id` is, so texts are scanned for hot keys only in that case.
    """
    key_col = unique_column_name(docs_df, "key")
    keyed_df = docs_df.withColumn(key_col, document_key())

    def find_hot_keys() -> list[int]:
        return hot_keys(keyed_df, [key_col]) if hot_keys(docs_df, ["doc_id"]) else []

    return skew_join(
        keyed_df,
        lookup_df.withColumnRenamed("key", key_col),
        [key_col],
        how,
        find_hot_keys,
    ).drop(key_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with one or more underscores to avoid colliding with a column of `df`."""
    existing = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name.lower() in existing:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column of the same name.

    The struct is evaluated once per row, even if a downstream filter references it.
    """
    temp_col = unique_column_name(df, "fields")
    struct_df = df.select("*", explode(array(struct)).alias(temp_col))
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in field_names}
    ).drop(temp_col)


def map_texts(
    func: Callable[..., Iterable[tuple]],
    schema_ddl: str,
    text_col: str,
    *extra_cols: Column,
) -> Column:
    """Apply `func` to chunks of rows in an Arrow UDF, returning a struct matching `schema_ddl`.

    `func` receives a list of UTF-8 texts (nulls become empty) and one list per extra column.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @releases_memory
    def run(*columns: pa.Array) -> pa.Array:
        results, offset = [pa.array([], arrow_type)], 0
        for texts in iter_chunks(columns[0]):
            extra_args = [
                column.slice(offset, len(texts)).to_pylist() for column in columns[1:]
            ]
            results.append(pa.array(list(func(texts, *extra_args)), arrow_type))
            offset += len(texts)
        return pa.concat_arrays(results)

    return arrow_udf(run, schema)(utf8(text_col), *extra_cols)
