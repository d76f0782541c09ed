"""Lookups, writes and reconciliation for a text store: a table of `id`, `content_type` and `content`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift import storage
from crawlsift.functions.base import column_function
from crawlsift.functions.routing import kinds_of
from crawlsift.functions.urls import id_page, id_time
from crawlsift.operators.records import (
    DROP,
    ERROR_TYPE,
    extract_validated,
    has_failed,
    validate_records,
)
from crawlsift.operators.sieves import prefilter_for_parsing, prefilter_by_keys
from crawlsift.operators.skew import with_range_slices, keep_last, salted_left_join
from crawlsift.schemas import ERROR, RECORD_KEY

# Puts (cell writes) must use this column family and one of these qualifiers, each mapped to a store column.
COLUMN_FAMILY = "cf"
COLUMN_BY_QUALIFIER = {"contentType": "content_type", "content": "content"}


@column_function
def _rejection_reason(
    identifier: Column, column_family: Column, qualifier: Column
) -> Column:
    return (
        F.when(identifier.isNull() | (identifier == ""), "no_id")
        .when(~column_family.eqNullSafe(COLUMN_FAMILY), "unknown_family")
        .when(
            qualifier.isNull() | ~qualifier.isin(*COLUMN_BY_QUALIFIER),
            "unknown_qualifier",
        )
    )


def split_puts(puts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split puts into valid and invalid rows, adding a rejection `reason` to the invalid ones."""
    reason = _rejection_reason("id", "column_family", "qualifier")
    return puts.filter(reason.isNull()), puts.filter(reason.isNotNull()).withColumn(
        "reason", reason
    )


def resolve_lookups(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Look up each request by exact id, returning a `found` flag and the store's value columns."""
    value_cols = [name for name in store.columns if name != "id"]
    lookup = store.withColumn("found", F.lit(True))
    return salted_left_join(
        requests.select("request_id", "id"), lookup, ["id"], spread_by=["request_id"]
    ).select("request_id", "id", F.col("found").isNotNull().alias("found"), *value_cols)


def _to_timeline(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Parse each id into `page` and `second` (epoch seconds), dropping rows whose id has no timestamp."""
    epoch_seconds = F.timestamp_diff(
        "SECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), id_time("id")
    )
    return df.select(
        id_page("id").alias("page"), epoch_seconds.alias("second"), *columns
    ).filter("second is not null")


def _find_nearest_ids(
    requests: DataFrame, request_count: int, store: DataFrame
) -> DataFrame:
    """Return `request_id` with the nearest capture's `id` and `offset_seconds` for requests whose page is stored.

    Requests and captures are sorted into one timeline and matched with window functions, which avoids joining each
    request to every capture of its page.
    """
    request_times = _to_timeline(requests, "request_id")
    captures = prefilter_by_keys(
        _to_timeline(store, "id"), request_times, ["page"], request_count
    )
    timeline = captures.unionByName(request_times, allowMissingColumns=True)
    order_by = ["page", "second", "request_id"]
    capture = F.when(F.col("id").isNotNull(), F.struct("page", "second", "id"))
    sliced = with_range_slices(timeline, order_by).withColumn("capture", capture)

    # One row per slice, with the last capture of all earlier slices and the first of all later ones.
    slice_window = Window.partitionBy(F.lit(0)).orderBy("slice")
    boundary_captures = (
        sliced.groupBy("slice")
        .agg(F.min("capture").alias("first"), F.max("capture").alias("last"))
        .select(
            "slice",
            F.max("last")
            .over(slice_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("before_slice"),
            F.min("first")
            .over(
                slice_window.orderBy(F.desc("slice")).rowsBetween(
                    Window.unboundedPreceding, -1
                )
            )
            .alias("after_slice"),
        )
    )

    def build_candidate(slice_capture: Column, boundary_col: str) -> Column:
        neighbour = F.coalesce(slice_capture, F.col(boundary_col))
        offset = neighbour["second"] - F.col("second")
        candidate = F.struct(
            F.abs(offset).alias("distance"),
            offset.alias("offset_seconds"),
            neighbour["id"].alias("id"),
        )
        return F.when(neighbour["page"] == F.col("page"), candidate)

    page_window = Window.partitionBy("slice", "page")
    nearest = F.least(
        build_candidate(
            F.max("capture").over(page_window.orderBy("second")), "before_slice"
        ),
        build_candidate(
            F.min("capture").over(page_window.orderBy(F.desc("second"))), "after_slice"
        ),
    )
    return (
        sliced.join(F.broadcast(boundary_captures), "slice")
        .select("request_id", nearest.alias("nearest"))
        .filter("request_id is not null and nearest is not null")
        .select("request_id", "nearest.id", "nearest.offset_seconds")
    )


def find_nearest_captures(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Match each request to the stored capture of the same page that is nearest in time, preferring the earlier on ties.

    `matched_id`, `offset_seconds` and the stored values are null if the id has no timestamp or its page is not stored.
    """
    request_count = requests.count()
    matches = requests.select("request_id").join(
        _find_nearest_ids(requests, request_count, store), "request_id", "left"
    )
    lookup = store.select("id", "content_type", "content")
    return salted_left_join(
        storage.materialize(matches, "nearest"),
        lookup,
        ["id"],
        ["request_id"],
        request_count,
    ).select(
        "request_id",
        F.col("id").alias("matched_id"),
        "offset_seconds",
        "content_type",
        "content",
    )


def route_contents(store: DataFrame) -> DataFrame:
    """Explode each stored row into one (`kind`, `id`, `value`) row per output that its content type matches."""
    return store.select(
        F.explode(kinds_of("content_type")).alias("kind"),
        "id",
        F.col("content").alias("value"),
    )


def _filter_storable(records: DataFrame) -> DataFrame:
    """Keep valid non-request records. A request shares its response's id and must not overwrite it."""
    return validate_records(
        records.filter(~F.col("warc_type").eqNullSafe("request")), DROP
    )


def extract_storable_rows(records: DataFrame) -> DataFrame:
    """Extract storable records and return the successful rows with their record keys. Ids are not deduplicated."""
    extracted = extract_validated(_filter_storable(records)).filter(
        ~has_failed("status")
    )
    return extracted.select("id", *RECORD_KEY, "content_type", "content")


def keep_last_per_id(df: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the last row in archive order (last write wins)."""
    return keep_last(df, ["id"], RECORD_KEY).drop(*RECORD_KEY)


def reconcile(store: DataFrame, records: DataFrame) -> DataFrame:
    """Return the ids that differ between the store and a fresh extraction, with the content length on each side.

    The `verdict` is 'missing' (not in the store), 'orphan' (no source record) or 'changed'. Content is compared by
    SHA-256 to avoid shuffling it.
    """

    def build_fingerprint(side: str) -> Column:
        char_count = F.length("content").cast("bigint")
        return F.struct(
            char_count.alias("chars"), F.sha2("content", 256).alias("sha")
        ).alias(side)

    stored = store.select("id", build_fingerprint("stored"))
    fresh = keep_last_per_id(
        extract_storable_rows(records).select(
            "id", *RECORD_KEY, build_fingerprint("fresh")
        )
    )
    diff_type = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("fresh").isNull(), "orphan")
        .otherwise("changed")
    )
    return (
        stored.join(fresh, "id", "full")
        .filter(~F.col("stored").eqNullSafe(F.col("fresh")))
        .select(
            "id",
            diff_type.alias("verdict"),
            F.col("stored.chars").alias("stored_chars"),
            F.col("fresh.chars").alias("fresh_chars"),
        )
    )


def retry_errors(store: DataFrame, records: DataFrame) -> DataFrame:
    """Retry extraction for only the source records of the store's error rows.

    The `outcome` is 'repaired', with the new type and content, or 'still_failing' or 'no_source' with the stored ones.
    """
    failed = store.filter(F.col("content_type").startswith(ERROR_TYPE)).select(
        "id", "content_type", "content"
    )
    retried = extract_validated(
        prefilter_for_parsing(_filter_storable(records), failed, ["id"])
    )
    latest = keep_last_per_id(
        retried.select(
            "id",
            *RECORD_KEY,
            F.struct("status", "content_type", "content").alias("new"),
        )
    )
    is_repaired = F.col("new.status") != ERROR
    outcome = (
        F.when(is_repaired, "repaired")
        .when(F.col("new").isNull(), "no_source")
        .otherwise("still_failing")
    )
    updates = {
        name: F.when(is_repaired, F.col(f"new.{name}")).otherwise(F.col(name))
        for name in failed.columns[1:]
    }
    return (
        failed.join(latest, "id", "left")
        .withColumns(updates)
        .select("id", outcome.alias("outcome"), *updates)
    )
