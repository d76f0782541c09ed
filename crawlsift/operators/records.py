"""Extract id, type and content from archive records. By default, bad records are flagged and do not fail the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.functions.base import column_function
from crawlsift.functions.headers import header_text, header_values
from crawlsift.functions.routing import kind_of
from crawlsift.functions.urls import is_valid_url, record_id
from crawlsift.operators.documents import READERS, may_match_types, with_text
from crawlsift.schemas import (
    BYTES,
    ERROR,
    MALFORMED,
    RECORD_KEY,
    STRING,
    optional_column,
)
from crawlsift.values import OVERSIZE_START

# Record content types for crawler metadata and DNS lookups.
SYSTEM_CONTENT_TYPES = ("application/warc-fields", "text/dns")

# Content type and error text prefix for rows whose payload could not be parsed.
ERROR_TYPE = "ERROR"
ERROR_PREFIX = "ERROR: "

# Modes for handling a malformed record: keep and flag it, drop it, or fail the job.
KEEP, DROP, FAIL = "keep", "drop", "fail"
MALFORMED_MODES = (KEEP, DROP, FAIL)


@column_function
def is_system_record(record_content_type: Column) -> Column:
    """Check for an exact system content type. Case variants, types with parameters and nulls do not match."""
    return record_content_type.isNotNull() & record_content_type.isin(
        *SYSTEM_CONTENT_TYPES
    )


@column_function
def _header_error_reason(
    record_content_type: Column, warc_date: Column, address: Column
) -> Column:
    return (
        F.when(record_content_type.isNull(), "no_content_type")
        .when(warc_date.isNull(), "no_date")
        .when(address.isNull(), "no_uri")
        .when(~is_valid_url(address), "bad_uri")
    )


@column_function
def _status(reason: Column, parse_status: Column) -> Column:
    return F.when(reason.isNull(), parse_status).otherwise(MALFORMED)


@column_function
def _content_type(status: Column, detected_type: Column) -> Column:
    return F.when(status == ERROR, ERROR_TYPE).when(status != MALFORMED, detected_type)


@column_function
def _content(status: Column, text: Column) -> Column:
    return F.when(status != MALFORMED, text)


@column_function
def _message(reason: Column, error_message: Column, error_cause: Column) -> Column:
    return F.coalesce(reason, F.concat(error_message, F.lit(":"), error_cause))


@column_function
def _error_text(status: Column, message: Column, headers: Column) -> Column:
    return F.when(
        status == ERROR,
        F.concat(F.lit(ERROR_PREFIX), message, F.lit(" | "), header_text(headers)),
    )


@column_function
def has_failed(status: Column) -> Column:
    """Return whether a row should be quarantined. An unsupported type does not count as a failure."""
    return status.isin(ERROR, MALFORMED)


@column_function
def is_truncated(headers: Column) -> Column:
    """Return whether the crawler marked the payload as truncated."""
    return F.array_size(header_values(headers, "WARC-Truncated")) > 0


def drop_system_records(records: DataFrame) -> DataFrame:
    """Drop crawler metadata and DNS records. Requests, revisits and resources are kept."""
    return records.filter(~is_system_record("record_content_type"))


def validate_records(records: DataFrame, malformed: str = KEEP) -> DataFrame:
    """Drop system records, and add `id` and a validation failure `reason` (null for valid records).

    The reason is the first match among 'no_content_type', 'no_date', 'no_uri', 'bad_uri' and 'no_payload'. A placeholder
    row for lost archive data uses its `loss` value as the reason. `malformed` is one of `MALFORMED_MODES`.
    """
    if malformed not in MALFORMED_MODES:
        raise ValueError(
            f"malformed must be one of {MALFORMED_MODES}, not {malformed!r}"
        )
    has_no_payload = (
        F.col("payload").isNull()
        & optional_column(records, OVERSIZE_START, BYTES).isNull()
    )
    reason = F.coalesce(
        optional_column(records, "loss", STRING),
        _header_error_reason("record_content_type", "warc_date", "target_uri"),
        F.when(has_no_payload, "no_payload"),
    )
    validated = drop_system_records(records).withColumns(
        {"id": record_id("target_uri", "warc_date"), "reason": reason}
    )
    if malformed == KEEP:
        return validated
    is_valid = F.col("reason").isNull()
    if malformed == DROP:
        return validated.filter(is_valid)
    error_message = F.format_string(
        "Malformed record in %s at byte %d: %s", *RECORD_KEY, "reason"
    )
    # The optimizer may reorder filters, so the assertion cannot assume system records have already been dropped.
    return validated.filter(
        F.assert_true(
            is_valid | is_system_record("record_content_type"), error_message
        ).isNull()
    )


def extract_validated(
    validated: DataFrame, *, raw_html: bool = True, **options
) -> DataFrame:
    """Run the extraction step of `extract_records`, for jobs that filter validated records before parsing."""
    return (
        with_text(validated, "payload", raw_html=raw_html, **options)
        .withColumns(
            {
                "detected_type": F.col("content_type"),
                "status": _status("reason", "status"),
                "message": _message("reason", "error_message", "error_cause"),
            }
        )
        .withColumns(
            {
                "content_type": _content_type("status", "detected_type"),
                "content": _content("status", "text"),
                "error_text": _error_text("status", "message", "headers"),
            }
        )
        .withColumn("kind", kind_of("content_type"))
        .drop("text", "part_count", "error_message", "error_cause", "reason")
    )


def extract_records(
    records: DataFrame, *, malformed: str = KEEP, raw_html: bool = True, **options
) -> DataFrame:
    """Extract all non-system records. Supports batch and streaming input and requires no shuffle.

    Preserves the input columns and adds:

    - `id`: `protocol::host::path::query::date`.
    - `status`: 'ok', 'unsupported', 'error' (the payload is corrupt or too large) or 'malformed'.
    - `detected_type`: the type detected from the payload bytes. `content_type` is the same, but 'ERROR' for errors
      and null for malformed records.
    - `kind`: the output the row is routed to, 'html', 'plaintext' or 'others'; null for malformed records.
    - `content`: the full text, null for failures. HTML is left raw for a later stage unless `raw_html` is False.
    - `message`: the failure reason. For errors, `error_text` combines it with the record's headers.

    See `validate_records` for `malformed`, and `operators.documents.with_text` for `fallback_charset` and `readers`.
    """
    return extract_validated(
        validate_records(records, malformed), raw_html=raw_html, **options
    )


def extract_failures(records: DataFrame) -> DataFrame:
    """Return the 'error' and 'malformed' rows of `extract_records`. Records that cannot fail are filtered out early."""
    may_fail = (
        F.col("reason").isNotNull()
        | F.col("payload").isNull()
        | may_match_types("payload", *READERS)
    )
    return extract_validated(validate_records(records).filter(may_fail)).filter(
        has_failed("status")
    )


def to_typed_rows(extracted: DataFrame) -> DataFrame:
    """Project non-malformed rows to three nullable string columns, using the error text as content for error rows."""
    return extracted.filter(F.col("status") != MALFORMED).select(
        "id", "content_type", F.coalesce("content", "error_text").alias("content")
    )
