import pytest
from pyspark.errors import PySparkException

from crawlsift import media
from crawlsift.formats.base import make_reader
from crawlsift.jobs.archives import run_table_job
from crawlsift.operators.documents import READERS
from crawlsift.operators.records import DROP, FAIL, extract_records, to_typed_rows
from crawlsift.operators.reports import summarize_failure_causes
from crawlsift.plans.records import typed_records
from crawlsift.plans.reports import failed_record_causes
from crawlsift.schemas import RECORD_SCHEMA
from crawlsift.sinks.routed_table import read_quarantine
from tests.builders import make_warc_record
from tests.support import assert_same_rows, create_df, collect_rows

VALID_RECORDS = [
    make_warc_record(1, b"<html><p>raw &amp; whole"),
    make_warc_record(2, b"%PDF-1.4 made up, and cut off", {"A": "1", "B": None}),
    make_warc_record(
        3, None, target_uri="dns:a.example", record_content_type="text/dns"
    ),
]
MALFORMED_RECORD = make_warc_record(4, target_uri=None)


def get_statuses_by_offset(spark, rows: list[dict], **options) -> dict:
    return dict(
        extract_records(create_df(spark, rows, RECORD_SCHEMA), **options)
        .select("file_offset", "status")
        .collect()
    )


def test_malformed_records_are_kept_by_default(spark):
    assert get_statuses_by_offset(spark, [*VALID_RECORDS, MALFORMED_RECORD]) == {
        1: "ok",
        2: "error",
        4: "malformed",
    }


def test_malformed_records_can_be_dropped(spark):
    assert get_statuses_by_offset(
        spark, [*VALID_RECORDS, MALFORMED_RECORD], malformed=DROP
    ) == {1: "ok", 2: "error"}


def test_malformed_records_raise_in_fail_mode(spark):
    assert get_statuses_by_offset(spark, VALID_RECORDS, malformed=FAIL) == {
        1: "ok",
        2: "error",
    }
    with pytest.raises(
        PySparkException, match="Malformed record in a.warc at byte 4: no_uri"
    ):
        extract_records(
            create_df(spark, [*VALID_RECORDS, MALFORMED_RECORD], RECORD_SCHEMA),
            malformed=FAIL,
        ).count()


def test_unknown_mode_is_rejected(spark):
    with pytest.raises(ValueError, match="keep"):
        get_statuses_by_offset(spark, VALID_RECORDS, malformed="ignore")


def test_typed_rows_contain_raw_html_and_error_messages(spark):
    typed_df = to_typed_rows(
        extract_records(
            create_df(spark, [*VALID_RECORDS, MALFORMED_RECORD], RECORD_SCHEMA)
        )
    )
    assert [(field.simpleString(), field.nullable) for field in typed_df.schema] == [
        ("id:string", True),
        ("content_type:string", True),
        ("content:string", True),
    ]
    error_message = "ERROR: cannot read the PDF file:DamagedDocument: the file has no end marker | [A=1, B=null]"
    assert sorted(collect_rows(typed_df)) == [
        (
            "http::a.example::/1::null::20210304050607",
            "text/html",
            "<html><p>raw &amp; whole",
        ),
        ("http::a.example::/2::null::20210304050607", "ERROR", error_message),
    ]


def test_typed_records_match_reference(spark, tables):
    actual_rows = collect_rows(typed_records(spark, tables.folder))
    assert all(
        content.startswith("ERROR: ")
        for _, content_type, content in actual_rows
        if content_type == "ERROR"
    )
    assert_same_rows(
        [
            (key, content_type, None if content_type == "ERROR" else content)
            for key, content_type, content in actual_rows
        ],
        [
            (row.id, row.content_type, row.content)
            for row in tables.extraction
            if row.status != "malformed"
        ],
    )


def test_failures_are_grouped_by_normalized_cause(spark):
    truncated_payloads = [
        b'<?xml version="1.0"?><a>' + b"x" * length for length in (1, 20)
    ]
    rows = [
        make_warc_record(5, truncated_payloads[0], {"warc-truncated": "length"}),
        *[make_warc_record(6, truncated_payloads[1])] * 2,
        MALFORMED_RECORD,
        VALID_RECORDS[0],
    ]
    cause = (
        "cannot read the XML document:ExpatError: no element found: line _, column _"
    )
    assert_same_rows(
        summarize_failure_causes(
            extract_records(create_df(spark, rows, RECORD_SCHEMA))
        ),
        [
            ("error", "application/xml", cause, 2, 1, "a.warc", 5),
            ("malformed", "text/plain", "no_uri", 1, 0, "a.warc", 4),
        ],
    )


def test_causes_account_for_every_failed_record(spark, tables):
    failures = {
        (file_name, offset): (status, content_type or "(none)")
        for file_name, offset, _, status, content_type, *_ in tables.quarantine()
    }
    causes = collect_rows(failed_record_causes(spark, tables.folder))
    assert_same_rows(
        [row[:2] for row in causes for _ in range(row[3])], failures.values()
    )
    assert all(failures[row[5:]] == row[:2] for row in causes)


def test_quarantined_records_can_be_replayed_with_custom_parser(spark, tmp_path):
    def parse_ascii(payload: bytes):
        yield payload.decode("ascii")

    output_dir = run_table_job(
        create_df(
            spark, [*VALID_RECORDS, make_warc_record(5, b"%PDF-\xff")], RECORD_SCHEMA
        ),
        str(tmp_path),
    )
    readers = {**READERS, media.PDF: make_reader("lenient PDF", parse_ascii)}
    replayed_df = extract_records(read_quarantine(spark, output_dir), readers=readers)
    assert_same_rows(
        replayed_df.selectExpr(
            "file_offset", "status", "content", "substring_index(message, ':', 1)"
        ),
        [
            (2, "ok", "%PDF-1.4 made up, and cut off", None),
            (5, "error", None, "cannot read the lenient PDF"),
        ],
    )
