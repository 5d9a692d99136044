"""Column helpers that handle nulls, invalid UTF-8 and column name collisions consistently across operators."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    xxhash64,
)

from modelyard.functions.columns import ColumnLike, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_SCHEMA = "struct<no_id: boolean, id: bigint, digest: bigint>"


def text_or_empty(text: ColumnLike) -> Column:
    """Return the text as valid UTF-8, or an empty string for null."""
    return coalesce(make_valid_utf8(as_column(text)), lit(""))


def word_count(text: ColumnLike) -> Column:
    """Return the number of words as a bigint, or 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("bigint")


def document_key(doc_id: ColumnLike, text: ColumnLike) -> Column:
    """Build a non-null key that sorts by id (nulls last) and is equal only for rows with the same id and text."""
    doc_id = as_column(doc_id).cast("bigint")
    # Cast to the type the key has when read back from Parquet, so joining on it needs no extra shuffle.
    return F.struct(doc_id.isNull(), coalesce(doc_id, lit(0)), xxhash64(text)).cast(
        DOCUMENT_KEY_SCHEMA
    )


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, *structs: Column) -> DataFrame:
    """Expand struct fields into top-level columns, overwriting existing columns of the same name."""
    struct_cols = {
        unique_column_name(df, f"record_{index}"): struct
        for index, struct in enumerate(structs)
    }
    structs_df = df.withColumns(struct_cols)
    fields = {
        field: col(name)[field]
        for name in struct_cols
        for field in structs_df.schema[name].dataType.names
    }
    return structs_df.withColumns(fields).drop(*struct_cols)
