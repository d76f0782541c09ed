"""Tests for streaming jobs across multiple micro-batches, restarts and replays."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from crawlsift import cli
from crawlsift.operators import sieves
from crawlsift.sinks.keyed_table import KeyedTable
from crawlsift.sources.tables import stream_table
from crawlsift.streaming.extraction import ArchiveExtraction, RecordExtraction
from crawlsift.streaming.merges import CellUpserts, FileTextUpdates
from crawlsift.streaming.monitors import HourlyOutcomes, PageChanges
from tests.awkward import write_rows
from tests.builders import build_http_response, warc_record
from tests.support import assert_same_rows, write_files


@pytest.fixture
def feed(spark, awkward, tmp_path):
    """Return a function that streams a table's rows through a job in three micro-batches, in random order.

    The job restarts for each batch. The second batch's checkpoint commit is deleted to simulate a crash between
    writing the output and committing, which forces a replay of that batch.
    """

    def run_job(job_cls, table_name: str):
        rows = pq.read_table(f"{awkward.folder}/{table_name}.parquet").to_pylist()
        random.Random(5).shuffle(rows)
        input_dir = tmp_path / f"{table_name}.parquet"
        input_dir.mkdir()
        for batch_id in range(3):
            write_rows(
                input_dir / f"part-{batch_id}.parquet", table_name, rows[batch_id::3]
            )
            job = job_cls(spark, str(tmp_path / "job"))
            job.catch_up(stream_table(spark, str(tmp_path), table_name))
            if batch_id == 1:
                for file_name in ("1", ".1.crc"):
                    (tmp_path / "job/checkpoint/commits" / file_name).unlink(
                        missing_ok=True
                    )
        assert (tmp_path / "job/checkpoint/commits/2").exists()
        return job

    return run_job


def test_archive_extraction(feed, awkward):
    result_df = feed(ArchiveExtraction, "archive_files").result()
    assert_same_rows(
        result_df.select(
            "file_path", "id", "kind", "content_type", "status", "content"
        ),
        awkward.stream_archive_extract(),
    )


def test_record_extraction(feed, awkward):
    job = feed(RecordExtraction, "warc_records")
    columns = [
        "file_name",
        "file_offset",
        "id",
        "kind",
        "content_type",
        "status",
        "content",
    ]
    assert_same_rows(job.result().select(columns), awkward.stream_record_extract())
    assert_same_rows(
        job.quarantine().select(*columns[:3], "status"),
        [row[:4] for row in awkward.quarantine()],
    )


def test_replay_of_uncommitted_write_creates_no_duplicates(
    spark, awkward, tmp_path, monkeypatch
):
    job = RecordExtraction(spark, str(tmp_path))
    records_df = stream_table(spark, awkward.folder, "warc_records")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(KeyedTable, "upsert")
        job.catch_up(records_df)
    assert any(tmp_path.glob("table/*/_SUCCESS")) and job.result().isEmpty()

    monkeypatch.setattr(sieves, "MAX_BROADCAST_BYTES", 0)
    result_df = job.catch_up(records_df).select(
        "file_name", "file_offset", "id", "kind", "content_type", "status", "content"
    )
    assert_same_rows(result_df, awkward.stream_record_extract())


def test_hourly_outcomes(feed, awkward):
    assert_same_rows(
        feed(HourlyOutcomes, "warc_records").result(), awkward.stream_hourly_outcomes()
    )


def test_page_changes(feed, awkward):
    job = feed(PageChanges, "warc_records")
    assert any(Path(job.folder).glob("checkpoint/state/0/*/*.changelog"))
    assert_same_rows(job.result(), awkward.stream_page_changes())


def test_file_text_updates(feed, awkward):
    texts_df = feed(FileTextUpdates, "file_changes").result()
    assert_same_rows(
        texts_df.select("file_path", "change_id", "changed_at", "content"),
        awkward.stream_file_text(),
    )


def test_cell_upserts(feed, awkward):
    job = feed(CellUpserts, "store_puts")
    expected_cells = {}
    expected_rejections = set()
    for put in sorted(awkward.table("store_puts"), key=lambda put: put.put_seq):
        if (
            put.id
            and put.column_family == "cf"
            and put.qualifier in ("content", "contentType")
        ):
            expected_cells[put.id, put.qualifier] = (
                put.cell_value,
                put.put_seq,
                put.put_at,
            )
        else:
            expected_rejections.add((put.put_seq,))
    assert_same_rows(
        job.result(),
        [(*cell_key, *value) for cell_key, value in expected_cells.items()],
    )
    assert_same_rows(job.rejected_puts().select("put_seq"), expected_rejections)


def test_query_command_resumes_from_checkpoint(spark, awkward, tmp_path):
    rows = [vars(row) for row in awkward.records]
    input_dir = tmp_path / "warc_records.parquet"
    input_dir.mkdir()
    for batch_id in range(2):
        write_rows(
            input_dir / f"part-{batch_id}.parquet", "warc_records", rows[batch_id::2]
        )
        options = [
            "--name",
            "stream_hourly_outcomes",
            "--folder",
            str(tmp_path / "job"),
        ]
        cli.main(
            ["query", str(tmp_path), str(tmp_path / f"result-{batch_id}"), *options]
        )
    assert (tmp_path / "job/checkpoint/commits/1").exists()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result-1")), awkward.stream_hourly_outcomes()
    )


def test_watch_command_processes_each_archive_once_regardless_of_age(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a b/new.warc": warc_record(build_http_response(b"new"))}
    )
    output_dir = tmp_path / "out"
    cli.main(["watch", input_dir, str(output_dir)])
    write_files(
        Path(input_dir), {"old.warc": warc_record(build_http_response(b"<html>old"))}
    )
    os.utime(f"{input_dir}/old.warc", (86_400, 86_400))
    cli.main(["watch", input_dir, str(output_dir)])
    assert_same_rows(
        ArchiveExtraction(spark, str(output_dir))
        .result()
        .select("file_path", "kind", "content"),
        [("a b/new.warc", "plaintext", "new"), ("old.warc", "html", "<html>old")],
    )
    assert sorted(path.name for path in output_dir.glob("table/kind=*")) == [
        "kind=html",
        "kind=plaintext",
    ]
