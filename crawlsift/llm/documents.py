"""Shared helpers for document operators: word tokenisation and joining per-row results back to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# The join key combines the id with a text hash, so results match the right row even if ids are duplicated or null.
ROW_KEY = ["row_id", "row_hash"]
ROW_KEY_SCHEMA = "row_id long, row_hash long"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def row_key(*extra_columns: str) -> list[Column]:
    """Build a document's non-null `ROW_KEY` columns, including any `extra_columns` in the hash."""
    doc_id = F.col("doc_id").cast("long")
    row_hash = F.xxhash64(
        doc_id, *(F.xxhash64(name) for name in ("text", *extra_columns))
    )
    return [F.coalesce(doc_id, F.lit(0)).alias("row_id"), row_hash.alias("row_hash")]


def to_keyed_rows(docs_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each document's `ROW_KEY`, with its original columns nested in a `row` struct to avoid name collisions."""
    return docs_df.select(*row_key(*extra_columns), F.struct("*").alias("row"))


def join_row_results(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join `results_df`, which must have at most one row per `ROW_KEY`. Unmatched documents get nulls.

    Results grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the text.
    """
    result_columns = [name for name in results_df.columns if name not in ROW_KEY]
    joined_df = to_keyed_rows(docs_df.drop(*result_columns)).join(
        results_df.hint("shuffle_hash"), ROW_KEY, "left"
    )
    return joined_df.select("row.*", *result_columns)


def with_struct_fields(docs_df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of `struct_column` as columns. The struct is evaluated once, even if a filter uses its fields."""
    fields = F.inline(F.array(struct_column))
    field_names = docs_df.select(fields).columns
    return docs_df.drop(*field_names).select("*", fields)
