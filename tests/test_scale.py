"""Test query plan structure and data skew handling when one key holds a third of all rows."""

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from crawlsift import storage
from crawlsift.jobs.archives import run_table_job
from crawlsift.operators import sieves, skew
from crawlsift.operators.containers import unpack_containers
from crawlsift.operators.history import (
    get_latest_texts,
    extract_page_captures,
    build_text_versions,
)
from crawlsift.operators.records import extract_records
from crawlsift.operators.redirects import resolve_redirects
from crawlsift.operators.store import find_nearest_captures
from crawlsift.plans import documents, pages, records, reports, store, streams
from crawlsift.schemas import FILE_SCHEMA, RECORD_SCHEMA
from crawlsift.settings import WIDE_ROW_SETTINGS, defaults
from crawlsift.sinks.routed_table import read_extracted
from crawlsift.sources.tables import SPREAD_SETTING, read_table
from tests.awkward import write_rows
from tests.builders import make_warc_record, zip_archive
from tests.support import (
    assert_same_rows,
    create_df,
    get_query_plan,
    collect_rows,
    measure_shuffle_bytes,
)

NUM_ROWS = 300_000


@pytest.fixture
def shuffled(settings):
    """Disable automatic broadcast joins and partition coalescing to get the plans used for large inputs."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.shuffle.partitions", 24)


@pytest.fixture
def skewed(spark):
    return spark.range(NUM_ROWS).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")


def largest_group_fraction(df, group_col) -> float:
    return df.groupBy(group_col).count().agg(F.max("count")).first()[0] / NUM_ROWS


def test_extraction_uses_one_scan_one_arrow_udf_and_no_shuffle(spark, crawl):
    plan = get_query_plan(
        extract_records(read_table(spark, crawl.folder, "warc_records")).filter(
            "status = 'ok'"
        )
    )
    assert [
        plan.count(node)
        for node in ("FileScan", "ArrowEvalPython", "BatchEvalPython", "Exchange")
    ] == [1, 1, 0, 0]


@pytest.mark.parametrize(
    "query",
    [
        documents.html_to_text,
        records.mime_detect,
        records.html_charset_decode,
        reports.payload_digest_check,
    ],
)
def test_query_uses_no_python_udfs(spark, crawl, query):
    assert "Python" not in get_query_plan(query(spark, crawl.folder))


@pytest.mark.parametrize(
    "query",
    [records.build_record_id, records.warc_header_get, reports.approx_heavy_hosts],
)
def test_query_prunes_payload_column(spark, crawl, query, settings):
    settings("spark.sql.maxMetadataStringLength", 1000)
    assert (
        "payload"
        not in re.search("ReadSchema: .*", get_query_plan(query(spark, crawl.folder)))[
            0
        ]
    )


def test_largest_payloads_applies_group_limit_before_shuffle(spark, crawl):
    assert re.search(
        "WindowGroupLimit .* 10, Partial",
        get_query_plan(reports.largest_payloads(spark, crawl.folder)),
    )


def test_filter_on_kind_prunes_partitions(spark, crawl, tmp_path):
    output_dir = run_table_job(
        read_table(spark, crawl.folder, "warc_records"), str(tmp_path)
    )
    files_df = (
        read_extracted(spark, output_dir)
        .filter("kind = 'html'")
        .select(F.input_file_name())
        .distinct()
    )
    assert "PartitionFilters: [isnotnull(outcome" in get_query_plan(files_df)
    assert all(
        "/outcome=extracted/kind=html/" in path for (path,) in collect_rows(files_df)
    )


@pytest.mark.parametrize(
    "query", [records.warc_extract, documents.extract_text, documents.html_to_text]
)
def test_input_is_repartitioned_only_when_enabled(spark, crawl, settings, query):
    assert "Exchange" not in get_query_plan(query(spark, crawl.folder))
    expected = collect_rows(query(spark, crawl.folder))
    settings(SPREAD_SETTING, True)
    assert "Exchange" in get_query_plan(query(spark, crawl.folder))
    assert_same_rows(query(spark, crawl.folder), expected)


def test_pdf_reading_order_uses_one_exchange(spark, crawl):
    assert (
        get_query_plan(documents.pdf_reading_order(spark, crawl.folder)).count(
            "Exchange"
        )
        == 1
    )


@pytest.fixture
def hot_page(tmp_path) -> str:
    """Write a table of captures of one page, with 10 MB of incompressible payloads and five duplicate records."""
    rng = random.Random(0)
    rows = [
        make_warc_record(
            offset, rng.randbytes(5000).hex().encode(), target_uri="http://a.test/"
        )
        for offset in range(1000)
    ]
    write_rows(tmp_path / "warc_records.parquet", "warc_records", rows + rows[:5])
    return str(tmp_path)


def test_only_latest_text_per_page_is_shuffled(spark, hot_page):
    latest_df = get_latest_texts(
        extract_page_captures(read_table(spark, hot_page, "warc_records"))
    )
    assert get_query_plan(latest_df).count("ArrowEvalPython") == 1
    assert 0 < measure_shuffle_bytes(spark, latest_df.collect) < 100_000
    assert latest_df.first().captures == 1000


def test_stream_shuffles_only_duplicate_records(spark, hot_page):
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: streams.stream_record_extract(spark, hot_page)
        )
        < 200_000
    )


def test_members_without_text_are_not_shuffled(spark):
    container = zip_archive(
        ("image", b"GIF8" + random.Random(0).randbytes(1_000_000)), ("text", "a")
    )
    unpacked_df = unpack_containers(
        create_df(spark, [{"file_path": "a", "content": container}], FILE_SCHEMA)
    )
    assert 0 < measure_shuffle_bytes(spark, unpacked_df.collect) < 10_000


@pytest.mark.parametrize("hot_key", [-1, None])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, shuffled, skewed, hot_key
):
    lookup_df = spark.range(-1, NUM_ROWS, 2).selectExpr("id AS key", "id * 2 AS value")
    joined_df = skew.salted_left_join(
        skewed.replace(-1, hot_key), lookup_df, ["key"], spread_by=["id"]
    )
    assert largest_group_fraction(joined_df, F.spark_partition_id()) < 0.15
    assert (
        joined_df.filter("value <=> IF(key % 2 = 0, NULL, key * 2)").count()
        == joined_df.count()
        == NUM_ROWS
    )


def test_range_slices_split_hot_key(shuffled, skewed):
    assert (
        largest_group_fraction(skew.with_range_slices(skewed, ["key", "id"]), "slice")
        < 0.1
    )


def test_builds_text_versions_for_hot_page(spark, shuffled):
    """All captures share a timestamp. The text changes at perfect-square offsets, then stays constant over many slices."""
    captures_df = spark.range(90_000).selectExpr(
        "'hot' AS page",
        "TIMESTAMP_NTZ '2021-03-01' AS captured_at",
        "'a' AS file_name",
        "id AS file_offset",
        "string(least(floor(sqrt(id)), 200) % 2) AS text",
    )
    assert_same_rows(
        build_text_versions(captures_df).selectExpr(
            "version_no", "captures", "replaced_at IS NULL"
        ),
        [
            *((root + 1, 2 * root + 1, False) for root in range(200)),
            (201, 50_000, True),
        ],
    )


def test_finds_nearest_captures_for_hot_page(spark, shuffled):
    def build_id_expr(seconds_expr: str) -> str:
        timestamp_expr = (
            f"timestampadd(SECOND, {seconds_expr}, TIMESTAMP_NTZ '2021-03-01')"
        )
        return f"concat('hot::', translate(string({timestamp_expr}), '- :', '')) AS id"

    captures_df = spark.range(20_000).selectExpr(
        build_id_expr("10 * id"), "'t' AS content_type", "string(id) AS content"
    )
    requests_df = spark.range(60_000).selectExpr(
        "id AS request_id", "IF(id % 3 = 0, 777, id) AS second"
    )
    nearest_df = find_nearest_captures(
        requests_df.selectExpr("request_id", build_id_expr("second")), captures_df
    )
    assert_same_rows(
        nearest_df.select("request_id", "offset_seconds", "content"),
        [
            (request_id, (second + 4) // 10 * 10 - second, str((second + 4) // 10))
            for request_id, second in collect_rows(requests_df)
        ],
    )


@pytest.mark.parametrize("addresses_per_batch", [1, 10_000])
def test_long_redirect_chains_and_loops(spark, settings, addresses_per_batch):
    """With small batches, no task sees a complete chain, so the joins must resolve it."""

    def make_redirect(offset: int, target: int) -> dict:
        return make_warc_record(offset, http_status=302, http_location=f"/{target}")

    settings("spark.sql.execution.arrow.maxRecordsPerBatch", addresses_per_batch)
    chain = [
        make_warc_record(0),
        *(make_redirect(offset, offset - 1) for offset in range(1, 301)),
    ]
    loop = [
        make_redirect(offset, 1000 + (offset + 1) % 100) for offset in range(1000, 1150)
    ]
    assert_same_rows(
        resolve_redirects(create_df(spark, chain + loop, RECORD_SCHEMA)).select(
            "outcome", "hops"
        ),
        [("resolved", hops) for hops in range(1, 301)] + [("loop", None)] * 150,
    )


@pytest.mark.parametrize(
    "query",
    [pages.revisit_text_resolve, pages.page_text_versions, store.store_error_retry],
)
def test_large_input_plans_match_reference_results(
    spark, awkward, shuffled, monkeypatch, query
):
    monkeypatch.setattr(sieves, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    assert_same_rows(query(spark, awkward.folder), getattr(awkward, query.__name__)())


@pytest.mark.parametrize(
    "query",
    [
        pages.redirect_resolve,
        store.store_lookup,
        store.store_nearest_capture,
        store.store_upsert,
    ],
)
def test_salted_joins_match_unsalted_joins(spark, crawl, shuffled, monkeypatch, query):
    expected = collect_rows(query(spark, crawl.folder))
    monkeypatch.setattr(sieves, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    assert_same_rows(query(spark, crawl.folder), expected)


def test_prefilter_with_few_keys_avoids_shuffle(spark, skewed):
    filtered_df = sieves.prefilter_by_keys(
        skewed, spark.range(5).withColumnRenamed("id", "key"), ["key"]
    )
    assert "Exchange hashpartitioning" not in get_query_plan(filtered_df)
    assert_same_rows(filtered_df.select("key"), [(1,), (2,), (4,)])
    with pytest.raises(ValueError, match="key should be bigint but is int"):
        sieves.prefilter_by_keys(
            skewed, spark.range(5).selectExpr("int(id) AS key"), ["key"]
        )


@pytest.mark.parametrize(
    ("filter_bytes", "most_strays"),
    [(1 << 20, 200), (1 << 15, 15_000), (1 << 12, NUM_ROWS)],
)
def test_prefilter_with_many_keys_keeps_matches_and_bounds_false_positives(
    spark, skewed, monkeypatch, filter_bytes, most_strays
):
    monkeypatch.setattr(sieves, "MAX_BROADCAST_KEYS", 1000)
    monkeypatch.setattr(sieves, "MAX_BROADCAST_BYTES", filter_bytes)
    filtered_df = sieves.prefilter_by_keys(
        skewed, spark.range(0, NUM_ROWS, 10).withColumnRenamed("id", "key"), ["key"]
    )
    assert (
        filtered_df.filter("key % 10 = 0").count()
        == skewed.filter("key % 10 = 0").count()
    )
    assert filtered_df.filter("key % 10 <> 0").count() < most_strays


def test_temporary_folder_is_under_checkpoint_dir(spark):
    with storage.temporary_folder(spark, "test") as temp_dir:
        assert temp_dir.startswith(spark.conf.get("spark.checkpoint.dir"))
        storage.publish_text(spark, f"{temp_dir}/note", "text")
    assert not storage.exists(spark, temp_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_folder(cluster_session, "test")


def test_defaults_preserve_user_config_and_are_unset_on_exit(spark):
    overridden_key, unset_key, *_ = WIDE_ROW_SETTINGS
    session = spark.newSession()
    session.conf.set(overridden_key, "3")
    with defaults(session, WIDE_ROW_SETTINGS):
        assert (session.conf.get(overridden_key), session.conf.get(unset_key)) == (
            "3",
            WIDE_ROW_SETTINGS[unset_key],
        )
    assert (session.conf.get(overridden_key), session.conf.get(unset_key, None)) == (
        "3",
        None,
    )
