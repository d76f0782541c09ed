"""The keyed store of extracted text, and the jobs that write to it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift import storage
from crawlsift.operators.sieves import prefilter_by_keys
from crawlsift.operators.store import (
    COLUMN_BY_QUALIFIER,
    extract_storable_rows,
    keep_last_per_id,
    retry_errors,
    split_puts,
)
from crawlsift.schemas import (
    LONG,
    PUT_SCHEMA,
    STORED_TEXT_SCHEMA,
    STRING,
    TIME,
    schema_of,
)
from crawlsift.sinks.keyed_table import KeyedTable

# `content_type_seq` and `content_seq` hold the sequence number of the last put to set each cell, if any.
_ROW_SCHEMA = schema_of(
    id=STRING,
    content_type=STRING,
    content=STRING,
    stored_at=TIME,
    content_type_seq=LONG,
    content_seq=LONG,
)
_REJECT_SCHEMA = schema_of(
    **{field.name: field.dataType for field in PUT_SCHEMA}, reason=STRING
)


def reject_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of invalid puts and their `reason`. It is keyed by `put_seq`, so replays are idempotent."""
    return KeyedTable(spark, path, _REJECT_SCHEMA, ["put_seq"])


def _utc_now() -> Column:
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())


def _latest_put(qualifier: str) -> Column:
    return F.max_by(
        F.struct("put_seq", "cell_value"),
        F.when(F.col("qualifier") == qualifier, F.col("put_seq")),
    )


class TextStore:
    """Content type and content keyed by record id. Writes are atomic commits, so an interrupted one has no effect."""

    def __init__(self, spark: SparkSession, path: str):
        self._rows = KeyedTable(spark, f"{path}/rows", _ROW_SCHEMA, ["id"])
        self._rejects = reject_table(spark, f"{path}/rejects")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TextStore":
        """Open the existing store at `path`. Raises FileNotFoundError if there is none."""
        store = cls(spark, path)
        if not store.exists():
            raise FileNotFoundError(f"There is no store in {path}")
        return store

    def exists(self) -> bool:
        return self._rows.exists()

    def create_if_absent(self, initial_df: DataFrame) -> None:
        """Initialise the store with rows matching `schemas.STORED_TEXT_SCHEMA`, unless it already exists."""
        if not self.exists():
            self._rows.upsert(initial_df)

    def read(self) -> DataFrame:
        """Return `id`, `content_type`, `content`, `stored_at` and `last_put_seq` (null if no put has set a cell)."""
        last_put_seq = F.greatest("content_type_seq", "content_seq").alias(
            "last_put_seq"
        )
        return self._rows.read().select(
            "id", "content_type", "content", "stored_at", last_put_seq
        )

    def get(self, *ids: str) -> DataFrame:
        """Look up a few rows by id. Files are sorted by id, so Parquet statistics let the scan skip most data."""
        return self.read().filter(F.col("id").isin(*ids))

    def rejected_puts(self) -> DataFrame:
        return self._rejects.read()

    def compact(self) -> None:
        self._rows.compact()

    def load_records(self, records_df: DataFrame) -> DataFrame:
        """Extract records and upsert the last successful one per id. Request records and failures are skipped.

        Returns the resulting store contents, with the `action` taken on each id: 'inserted', 'updated' or 'kept'.
        """
        existing_df = self._rows.read()
        existing_ids_df = self._rows.keys()
        loaded_df = self._write(keep_last_per_id(extract_storable_rows(records_df)))
        upserted_df = loaded_df.join(
            existing_ids_df.withColumn("action", F.lit("updated")), "id", "left"
        )
        unchanged_df = existing_df.join(loaded_df, "id", "left_anti").withColumn(
            "action", F.lit("kept")
        )
        return (
            upserted_df.fillna("inserted", ["action"])
            .unionByName(unchanged_df)
            .select(*STORED_TEXT_SCHEMA.names, "action")
        )

    def apply_puts(self, puts_df: DataFrame) -> None:
        """Merge cell-level writes (puts) into the store and send invalid ones to the reject table.

        Each cell takes the value of the put with the highest `put_seq` across all batches, even if that value is
        null. Any put overwrites a value that was not set by a put.
        """
        valid_df, invalid_df = split_puts(puts_df)
        self._rejects.upsert(invalid_df.dropDuplicates(["put_seq"]))
        latest_puts_df = valid_df.groupBy("id").agg(
            *(
                _latest_put(qualifier).alias(f"{column}_put")
                for qualifier, column in COLUMN_BY_QUALIFIER.items()
            )
        )
        updates = {}
        for column in COLUMN_BY_QUALIFIER.values():
            put = F.col(f"{column}_put")
            stored_seq = F.col(f"{column}_seq")
            updates[f"{column}_seq"] = F.greatest(put["put_seq"], stored_seq)
            updates[column] = F.when(
                put["put_seq"] == updates[f"{column}_seq"], put["cell_value"]
            ).otherwise(F.col(column))
        existing_df = prefilter_by_keys(self._rows.read(), puts_df, ["id"])
        self._write(latest_puts_df.join(existing_df, "id", "left").withColumns(updates))

    def retry_errors(self, records_df: DataFrame) -> DataFrame:
        """Retry extraction for error rows and upsert those that succeed. Returns the outcome for every error row."""
        outcomes_df = storage.materialize(
            retry_errors(self.read(), records_df), "retries"
        )
        self._write(outcomes_df.filter(F.col("outcome") == "repaired"))
        return outcomes_df

    def _write(self, df: DataFrame) -> DataFrame:
        return self._rows.upsert(df.withColumn("stored_at", _utc_now()))
