"""Tests for reading from the file system, using synthetic archives, some deliberately corrupted."""

import hashlib
import random
from io import BytesIO

import pytest

from crawlsift.operators.audits import audit_archives
from crawlsift.plans.archives import record_index
from crawlsift.sources import members
from crawlsift.sources.archives import scan_blocks, scan_records, watch_folder
from crawlsift.sources.folders import list_files, load_files, read_files
from crawlsift.sources.framing import ArchiveReader, Frame, SkippedRange
from crawlsift.sources.splits import compute_splits
from crawlsift.sources.tables import read_table
from crawlsift.values import LIMIT_SETTING
from tests import plain
from tests.builders import encode_chunked, gzipped, build_http_response, warc_record
from tests.support import assert_same_rows, collect_rows, write_files


def read_frames(reader: ArchiveReader) -> list[Frame]:
    return [item for item in reader if isinstance(item, Frame)]


def read_archive_contents(archive: bytes, **options) -> list[bytes | SkippedRange]:
    return [
        item if isinstance(item, SkippedRange) else item.block
        for item in ArchiveReader(BytesIO(archive), **options)
    ]


def flip_byte(content: bytes, position: int) -> bytes:
    return (
        content[:position] + bytes([content[position] ^ 0xFF]) + content[position:][1:]
    )


def md5(content: bytes) -> str:
    return hashlib.md5(content).hexdigest()


def read_files_df(spark, folder: str, **options):
    return read_files(spark, folder, **options).select(
        "file_path", "file_size", "content"
    )


@pytest.fixture(scope="module")
def deceptive_archives() -> dict[str, bytes]:
    """Build archives with nested archives as payloads, so inner records can be mistaken for top-level records."""
    rng = random.Random(3)
    inner_records = [
        warc_record(rng.randbytes(60), f"http://inner.example/{i}") for i in range(12)
    ]
    payloads = [
        b"".join(inner_records),
        b"".join(map(gzipped, inner_records)),
        b"WARC/1.0\r\nContent-Length: 999999\r\n\r\n",
        b"",
    ]
    records = [
        warc_record(rng.choice([*payloads, rng.randbytes(200)])) for _ in range(40)
    ]
    gzip_archive = b"".join(gzipped(record, level=0) for record in records)
    return {
        "plain.warc": b"".join(records),
        "members.warc.gz": gzip_archive,
        "pairs.warc.gz": b"".join(
            gzipped(b"".join(records[i : i + 2])) for i in range(0, 40, 2)
        ),
        "straddling.warc.gz": b"".join(
            gzipped(b"".join(records)[i : i + 900]) for i in range(0, 60_000, 900)
        ),
        "whole.warc.gz": gzipped(b"".join(records), level=0),
        "cut.warc.gz": gzip_archive[:-700],
        "broken.warc.gz": gzip_archive[:20_000]
        + b"\xff" * 3000
        + gzip_archive[23_000:],
        "littered.warc": b"junk\r\n".join(records),
        "foreign.html": b"<html>\n" + b"".join(records),
        "foreign.gz": gzipped(b"<html>\n") + gzip_archive,
        "empty.warc": b"",
    }


def test_record_index_matches_reference_scan(spark, tables):
    assert_same_rows(
        record_index(read_table(spark, tables.folder, "archive_files")),
        tables.warc_scan(),
    )


@pytest.mark.parametrize("split_bytes", [301, 2048, 10_000])
def test_split_scan_matches_whole_file_scan(
    spark, tmp_path, deceptive_archives, split_bytes
):
    files_df = list_files(spark, write_files(tmp_path, deceptive_archives))
    assert_same_rows(
        scan_blocks(files_df, split_bytes).select("file_path", "file_offset", "block"),
        [
            (name, frame.offset, frame.block)
            for name, content in deceptive_archives.items()
            for frame in read_frames(ArchiveReader(BytesIO(content)))
        ],
    )
    assert_same_rows(
        audit_archives(files_df, split_bytes), collect_rows(audit_archives(files_df))
    )
    skipped_df = scan_records(files_df, split_bytes, keep_losses=True).filter(
        "loss IS NOT NULL"
    )
    items = [
        (name, item)
        for name, content in deceptive_archives.items()
        for item in read_archive_contents(content)
    ]
    assert_same_rows(
        skipped_df.select("file_name", "file_offset", "loss"),
        [(name, *item) for name, item in items if isinstance(item, SkippedRange)],
    )


def test_large_archive_is_split_across_tasks(spark, tmp_path, deceptive_archives):
    files_df = list_files(spark, write_files(tmp_path, deceptive_archives)).filter(
        "file_path = 'members.warc.gz'"
    )
    split_sizes = [
        stop - start
        for _, _, start, stop in collect_rows(compute_splits(files_df, 5000))
    ]
    assert (
        sum(split_sizes) == len(deceptive_archives["members.warc.gz"])
        and max(split_sizes) < 10_000
    )


def test_streaming_scan_splits_large_archives_across_tasks(
    spark, tmp_path, deceptive_archives
):
    input_dir = write_files(tmp_path / "in", deceptive_archives)
    output_dir = str(tmp_path / "out")
    columns = ["file_path", "file_offset", "block"]
    blocks_df = scan_blocks(watch_folder(spark, input_dir), 5000).selectExpr(
        *columns, "spark_partition_id() AS task"
    )
    writer = blocks_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer.trigger(availableNow=True).start(output_dir).awaitTermination()

    result_df = spark.read.parquet(output_dir)
    assert_same_rows(
        result_df.select(columns),
        collect_rows(scan_blocks(list_files(spark, input_dir)).select(columns)),
    )
    assert (
        result_df.filter("file_path = 'members.warc.gz'")
        .select("task")
        .distinct()
        .count()
        > 1
    )


@pytest.mark.parametrize(
    "pack", [b"".join, lambda records: b"".join(map(gzipped, records))]
)
def test_reader_handles_truncation_at_any_offset(pack, monkeypatch):
    monkeypatch.setattr(members, "READ_BYTES", 7)
    archive = pack(
        [warc_record(b"one"), warc_record(b""), warc_record(warc_record(b"quoted"))]
    )
    for length in range(len(archive) + 1):
        records, is_truncated = plain.parse_archive_records(archive[:length])
        reader = ArchiveReader(BytesIO(archive[:length]))
        assert [(frame.offset, frame.block) for frame in read_frames(reader)] == [
            record[::2] for record in records
        ]
        assert reader.cut_off == is_truncated


def test_reader_recovers_after_corrupt_record():
    missing_length = warc_record(b"lost").replace(b"Content-Length", b"Size")
    wrong_length = warc_record(b"shortened").replace(b"Length: 9", b"Length: 5")
    archive = missing_length + wrong_length + warc_record(b"last")
    assert read_archive_contents(archive) == [
        (0, "damaged"),
        b"short",
        (archive.index(b"ened"), "damaged"),
        b"last",
    ]


@pytest.mark.parametrize("held_bytes", [10, members.HELD_BYTES])
def test_reader_skips_only_the_corrupt_gzip_member(monkeypatch, held_bytes):
    monkeypatch.setattr(members, "HELD_BYTES", held_bytes)
    blocks = [b"%d" % i for i in range(1000)]
    gzip_members = [gzipped(warc_record(block)) for block in blocks]
    archive = b"".join(gzip_members)
    start = len(b"".join(gzip_members[:10]))
    for corrupt_offset in (
        0,
        1,
        10,
        40,
        len(gzip_members[10]) - 6,
        len(gzip_members[10]) - 1,
    ):
        assert read_archive_contents(flip_byte(archive, start + corrupt_offset)) == [
            *blocks[:10],
            (start, "damaged"),
            *blocks[11:],
        ]


def test_contiguous_corruption_is_reported_as_one_skipped_range():
    record = warc_record(b"x")
    valid = gzipped(record)
    corrupt = flip_byte(gzipped(record), -6)
    assert read_archive_contents(
        valid + corrupt + b"junk" + gzipped(b"junk") + corrupt + valid
    ) == [b"x", (len(valid), "damaged"), b"x"]
    assert read_archive_contents(gzipped(record[:30] + b"\r\n") + valid + b"\r\n") == [
        (0, "damaged"),
        b"x",
    ]
    assert read_archive_contents(valid + valid[:-3]) == [
        b"x",
        b"x",
        (len(valid), "cut_off"),
    ]
    assert read_archive_contents(record + record[:-5]) == [
        b"x",
        (len(record), "cut_off"),
    ]
    assert read_archive_contents(record + b"junk\nmore junk") == [
        b"x",
        (len(record), "damaged"),
    ]
    assert (
        read_archive_contents(b"<html>") == [(0, "not_warc")]
        and read_archive_contents(b"") == []
    )


def test_header_size_is_bounded_only_by_value_size_limit():
    archive = warc_record(b"first", extra=("X: " + "x" * (20 << 20),)) + warc_record(
        b"second"
    )
    assert read_archive_contents(archive) == [b"first", b"second"]
    assert read_archive_contents(archive, limit=1 << 20) == [
        (0, "too_large"),
        b"second",
    ]


@pytest.mark.parametrize("pack", [bytes, gzipped])
def test_oversized_blocks_and_payloads_report_length_and_md5(
    spark, settings, tmp_path, pack
):
    settings(LIMIT_SETTING, 2000)
    random_bytes = random.Random(0).randbytes(700_000)
    text = b"a" * 700_000
    payload_by_block = {
        build_http_response(
            encode_chunked(gzipped(random_bytes), 999),
            "Transfer-Encoding: chunked",
            "Content-Encoding: gzip",
        ): random_bytes,
        build_http_response(random_bytes, "Content-Encoding: gzip"): random_bytes,
        build_http_response(gzipped(text), "Content-Encoding: gzip"): text,
        build_http_response(b"small"): b"small",
    }
    files_df = list_files(
        spark,
        write_files(
            tmp_path, {"a": pack(b"".join(map(warc_record, payload_by_block)))}
        ),
    )
    assert_same_rows(
        record_index(files_df).select("block_length", "block_md5"),
        [(len(block), md5(block)) for block in payload_by_block],
    )
    records_df = scan_records(files_df)
    assert_same_rows(
        records_df.selectExpr(
            "http_status",
            "payload_length",
            "payload_md5",
            "coalesce(payload, oversize_start)",
        ),
        [
            (200, len(payload), md5(payload), payload[:1024])
            for payload in payload_by_block.values()
        ],
    )


def test_read_files_returns_one_row_per_file(spark, tmp_path):
    visible_files = {
        "top": b"1",
        "a b/c, (2) [*] %20:ä.txt": b"22",
        "a b/deep/er/x.gz": gzipped(b"3"),
        "d/empty": b"",
    }
    all_files = visible_files | {"_SUCCESS": b"", "d/.hidden": b"x", "_logs/x": b"x"}
    folder = write_files(tmp_path / "in %41 [put]", all_files)
    for skip_hidden, expected in ((False, all_files), (True, visible_files)):
        result_df = read_files_df(spark, folder, skip_hidden=skip_hidden)
        assert_same_rows(
            result_df,
            [(path, len(content), content) for path, content in expected.items()],
        )
    assert collect_rows(read_files_df(spark, f"{folder}/top")) == [("top", 1, b"1")]


def test_load_files_distinguishes_unreadable_from_oversized_files(
    spark, settings, tmp_path
):
    settings(LIMIT_SETTING, 4)
    files_df = list_files(
        spark, write_files(tmp_path, {"gone": b"x", "large": b"12345"})
    )
    (tmp_path / "gone").unlink()
    assert_same_rows(
        load_files(files_df),
        [("gone", 1, None, None, None), ("large", 5, None, b"12345", md5(b"12345"))],
    )


@pytest.mark.parametrize("split_bytes", [50, 10_000])
def test_unreadable_archive_is_logged_and_skipped(
    spark, tmp_path, logged_failures, split_bytes
):
    files_df = list_files(
        spark,
        write_files(
            tmp_path, {"gone": warc_record(b"lost"), "there": warc_record(b"found")}
        ),
    )
    (tmp_path / "gone").unlink()
    assert collect_rows(scan_blocks(files_df, split_bytes).select("block")) == [
        (b"found",)
    ]
    assert logged_failures() == ["No record in gone at byte 0: unreadable"]


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "absent"))


def test_glob_patterns_match_files_and_folders(spark, tmp_path):
    paths = [
        "2020-12/a.gz",
        "2021-01/b.gz",
        "2021-01/c.log",
        "2021-02/d.gz/part",
        "2021-notes",
    ]
    folder = write_files(tmp_path, dict.fromkeys(paths, b"x"))
    assert_same_rows(
        read_files_df(spark, f"{folder}/2021-*/*.gz"),
        [(paths[1], 1, b"x"), (paths[3], 1, b"x")],
    )
    with pytest.raises(FileNotFoundError, match="Nothing matches"):
        list_files(spark, f"{folder}/2021-n*/*.gz")
