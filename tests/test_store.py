"""Tests for keyed tables and the text store."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from crawlsift.jobs.text_store import TextStore
from crawlsift.operators import sieves
from crawlsift.plans.store import store_lookup, store_put_get
from crawlsift.schemas import (
    LONG,
    PUT_SCHEMA,
    RECORD_SCHEMA,
    STORED_TEXT_SCHEMA,
    STRING,
    schema_of,
)
from crawlsift.sinks import keyed_table
from crawlsift.sinks.commits import CommitLog
from crawlsift.sinks.keyed_table import KeyedTable
from crawlsift.sources.tables import read_table
from tests.builders import make_warc_record
from tests.support import assert_same_rows, create_df, get_query_plan, collect_rows

SCHEMA = schema_of(key=LONG, version=LONG, value=STRING)
VALUE_COLUMNS = ("id", "content_type", "content")


def make_put(
    seq: int, key: str | None, qualifier: str, value: str | None, family: str = "cf"
) -> dict:
    return {
        "put_seq": seq,
        "id": key,
        "column_family": family,
        "qualifier": qualifier,
        "cell_value": value,
    }


@pytest.fixture(autouse=True)
def plans_for_large_tables(monkeypatch):
    monkeypatch.setattr(keyed_table, "SMALL_FOLDER_BYTES", 0)


@pytest.fixture
def store(spark, tmp_path) -> TextStore:
    text_store = TextStore(spark, str(tmp_path))
    text_store.create_if_absent(
        create_df(
            spark,
            [{"id": "a", "content_type": "old type", "content": "old"}],
            STORED_TEXT_SCHEMA,
        )
    )
    return text_store


@pytest.mark.parametrize("newest_by", [(), ("version",)])
@pytest.mark.parametrize("broadcast_bytes", [sieves.MAX_BROADCAST_BYTES, 0])
def test_repeated_upserts_keep_latest_rows_and_bound_folder_count(
    spark, tmp_path, monkeypatch, newest_by, broadcast_bytes
):
    monkeypatch.setattr(sieves, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng, expected = random.Random(4), {}
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], newest_by)
    commit_log = CommitLog(spark, str(tmp_path))
    oldest_folders = set()
    assert not table.exists() and table.read().count() == 0
    for batch_id in range(12):
        keys = (
            rng.sample(range(9000), 8000)
            if batch_id == 0
            else rng.sample(range(30), 10)
        )
        rows = [
            {
                "key": key,
                "version": rng.randrange(4),
                "value": f"{batch_id} {rng.random()}",
            }
            for key in keys
        ]
        table.upsert(create_df(spark, rows, SCHEMA).coalesce(1))
        oldest_folders.add(commit_log.current().folders[0])
        for row in rows:
            if (
                not newest_by
                or row["version"] >= expected.get(row["key"], row)["version"]
            ):
                expected[row["key"]] = row
    assert len(commit_log.current().folders) <= 8 and len(oldest_folders) == 1
    assert_same_rows(table.read(), [row.values() for row in expected.values()])
    table.compact()
    assert len(commit_log.current().folders) == 1
    assert_same_rows(table.read(), [row.values() for row in expected.values()])


@pytest.mark.parametrize("newest_by", [(), ("version",)])
def test_read_after_small_upsert_avoids_shuffle(spark, tmp_path, settings, newest_by):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], newest_by)
    for num_rows in (1000, 3):
        table.upsert(
            spark.range(num_rows).selectExpr("id AS key", f"'{num_rows}' AS value")
        )
    assert "Exchange hashpartitioning" not in get_query_plan(table.read())
    assert_same_rows(table.read().groupBy("value").count(), [("1000", 997), ("3", 3)])


def test_commit_detects_concurrent_writer(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    base_version = commit_log.current()
    committed_version = commit_log.commit(base_version, [commit_log.new_folder()])
    with pytest.raises(RuntimeError, match="Another writer"):
        commit_log.commit(base_version, [commit_log.new_folder()])
    assert commit_log.current() == committed_version


def test_commit_log_returns_latest_version(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for version_number in range(1, 20):
        version = commit_log.commit(
            commit_log.current(), [commit_log.new_folder()] * (version_number % 3)
        )
        assert version.number == version_number and commit_log.current() == version


def test_point_lookups_use_predicate_pushdown(spark, store, settings):
    settings("spark.sql.maxMetadataStringLength", 1000)
    store.apply_puts(
        create_df(
            spark,
            [make_put(1, "b", "content", "new"), make_put(2, "c", "content", "other")],
            PUT_SCHEMA,
        )
    )
    result_df = store.get("a", "b", "absent")
    assert_same_rows(result_df.select("id", "content"), [("a", "old"), ("b", "new")])
    assert get_query_plan(result_df).count("PushedFilters: [In(id") == get_query_plan(
        result_df
    ).count("FileScan")


def test_create_if_absent_preserves_existing_store(spark, store):
    store.create_if_absent(create_df(spark, [{"id": "b"}], STORED_TEXT_SCHEMA))
    assert collect_rows(store.read().select("id")) == [("a",)]


def test_keeps_latest_put_per_cell_across_batches(spark, store):
    invalid_puts = [
        make_put(7, "", "content", "x"),
        make_put(8, "a", "content", "x", family="CF"),
        make_put(9, "a", "title", "x"),
    ]
    first_df = create_df(
        spark,
        [
            make_put(5, "a", "content", None),
            make_put(2, "b", "content", "new"),
            *invalid_puts * 2,
        ],
        PUT_SCHEMA,
    )
    late_df = create_df(
        spark,
        [
            make_put(4, "a", "content", "too late"),
            make_put(1, "b", "contentType", "in time"),
        ],
        PUT_SCHEMA,
    )
    for batch_df in (first_df, late_df, first_df):
        store.apply_puts(batch_df)
    assert_same_rows(
        store.read().drop("stored_at"),
        [("a", "old type", None, 5), ("b", "in time", "new", 2)],
    )
    expected_rejections = [
        (7, "no_id"),
        (8, "unknown_family"),
        (9, "unknown_qualifier"),
    ]
    assert_same_rows(
        store.rejected_puts().select("put_seq", "reason"), expected_rejections
    )


def test_failed_write_leaves_store_unchanged(spark, store):
    def inject_failure(df, key_col: str, value_col: str):
        fail_on_last_row = F.when(F.col(key_col) < 9, F.col(value_col)).otherwise(
            F.raise_error("stop")
        )
        return df.repartition(4).withColumn(value_col, fail_on_last_row)

    puts_df = create_df(
        spark,
        [make_put(seq, str(seq), "content", "x") for seq in range(10)],
        PUT_SCHEMA,
    )
    records_df = create_df(
        spark, [make_warc_record(offset) for offset in range(10)], RECORD_SCHEMA
    )
    with pytest.raises(PySparkException, match="stop"):
        store.apply_puts(inject_failure(puts_df, "put_seq", "cell_value"))
    with pytest.raises(PySparkException, match="stop"):
        store.load_records(inject_failure(records_df, "file_offset", "payload"))
    assert collect_rows(store.read().select(*VALUE_COLUMNS)) == [
        ("a", "old type", "old")
    ]
    store.apply_puts(puts_df)
    assert store.read().count() == 11


def test_reloading_records_leaves_content_unchanged(spark, awkward, tmp_path):
    store = TextStore(spark, str(tmp_path))
    records_df = read_table(spark, awkward.folder, "warc_records")
    store.create_if_absent(read_table(spark, awkward.folder, "text_store"))
    store.load_records(records_df)
    store.compact()
    expected = [
        (*values, action.replace("inserted", "updated"))
        for *values, action in awkward.archive_store_load()
    ]
    assert_same_rows(
        store.load_records(records_df).select(*VALUE_COLUMNS, "action"), expected
    )


def test_retry_errors_updates_only_repaired_rows(spark, awkward, tmp_path):
    store = TextStore(spark, str(tmp_path))
    store.create_if_absent(read_table(spark, awkward.folder, "text_store"))
    before = {row[0]: row for row in collect_rows(store.read())}
    store.retry_errors(read_table(spark, awkward.folder, "warc_records"))
    repaired = [
        (key, *values)
        for key, outcome, *values in awkward.store_error_retry()
        if outcome == "repaired"
    ]
    after = collect_rows(store.read())
    assert repaired and len(after) == len(before)
    assert_same_rows([row[:3] for row in after if row != before[row[0]]], repaired)


def test_store_lookup_reads_from_persisted_store(spark, awkward, tmp_path):
    expected_df = store_put_get(spark, awkward.folder, str(tmp_path)).drop(
        "last_put_seq"
    )
    assert_same_rows(
        store_lookup(spark, awkward.folder, str(tmp_path)), collect_rows(expected_df)
    )
