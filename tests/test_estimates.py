"""Test approximate aggregations, sampling and classifiers against exact counts and held-out labels."""

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crawlsift import media
from crawlsift.operators import estimates, learning
from crawlsift.operators.reports import stratified_sample
from crawlsift.plans import reports
from crawlsift.schemas import LABEL_SCHEMA, RECORD_SCHEMA
from crawlsift.sources.tables import read_table
from tests import plain
from tests.brute_force import BruteForceReference, distinct, group_by, place
from tests.builders import make_warc_record
from tests.support import assert_same_rows, create_df, collect_rows


def group_urls_by_host(tables: BruteForceReference) -> dict[str, list[str]]:
    valid_urls = (
        row.target_uri for row in tables.extraction if plain.parse_url(row.target_uri)
    )
    return group_by(valid_urls, lambda url: plain.lower(plain.parse_url(url)[1]))


def get_latest_labels(tables: BruteForceReference, column: str) -> dict:
    sorted_labels = sorted(tables.table("payload_labels"), key=lambda row: row.label_id)
    return {
        place(row): getattr(row, column)
        for row in sorted_labels
        if getattr(row, column) is not None
    }


def compute_accuracy(rows: list[tuple]) -> float:
    is_correct = [
        label == predicted
        for _, _, label, held_out, predicted in rows
        if held_out and label
    ]
    assert len(is_correct) >= 20
    return sum(is_correct) / len(is_correct)


def test_approx_distinct_urls_matches_exact_counts(spark, tables):
    expected = [
        (host, len(urls), len(set(urls)))
        for host, urls in group_urls_by_host(tables).items()
    ]
    assert_same_rows(reports.approx_distinct_urls(spark, tables.folder), expected)


def test_approx_heavy_hosts_within_error_bounds(spark, tables):
    exact_counts = {
        host: len(urls) for host, urls in group_urls_by_host(tables).items()
    }
    approx_counts = dict(collect_rows(reports.approx_heavy_hosts(spark, tables.folder)))
    total = sum(exact_counts.values())
    assert {host for host in exact_counts if exact_counts[host] > total / 100} <= set(
        approx_counts
    )
    for host, estimate in approx_counts.items():
        assert exact_counts[host] >= total / 200 and abs(
            estimate - exact_counts[host]
        ) <= math.ceil(total / 200)


def test_sketches_stay_within_error_bounds_above_capacity(spark):
    host_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 96 = 1 THEN 'warm' WHEN id % 204 = 2 THEN 'cool' ELSE hex(id) END"
    records_df = spark.range(600_000, numPartitions=16).selectExpr(
        f"concat('http://', {host_expr}, '/', id) AS target_uri",
        "'application/http' AS record_content_type",
    )
    assert dict(
        collect_rows(estimates.find_frequent_hosts(records_df))
    ) == pytest.approx({"hot": 200_000, "warm": 6250}, abs=3000)

    def estimate_hot_host_urls(df) -> int:
        return (
            estimates.estimate_distinct_urls_per_host(df)
            .filter("host = 'hot'")
            .first()
            .approx_urls
        )

    assert estimate_hot_host_urls(records_df) == pytest.approx(200_000, rel=0.05)
    assert estimate_hot_host_urls(records_df.coalesce(1)) == estimate_hot_host_urls(
        records_df.union(records_df).repartition(5)
    )


def test_approx_payload_quantiles_within_error_bounds(spark, tables):
    payloads_by_type = group_by(
        (row.payload for row in tables.extraction if row.payload is not None),
        plain.sniff,
    )
    actual = collect_rows(reports.approx_payload_quantiles(spark, tables.folder))
    assert sorted(row[0] for row in actual) == sorted(payloads_by_type)
    for content_type, count, max_length, *quantiles in actual:
        lengths = sorted(map(len, payloads_by_type[content_type]))
        assert (count, max_length) == (
            len(lengths),
            lengths[-1],
        ) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert estimate in lengths[max(0, min_rank - 1) : max_rank]


def test_samples_up_to_twenty_source_rows_per_stratum(spark, tables):
    strata = group_by(tables.sound, lambda row: (row.content_type, row.status))
    samples_by_stratum = group_by(
        collect_rows(reports.review_sample(spark, tables.folder)), lambda row: row[:2]
    )
    assert samples_by_stratum.keys() == strata.keys()
    for stratum, rows in samples_by_stratum.items():
        stratum_size = len(strata[stratum])
        assert sorted(row[2:4] for row in rows) == [
            (i + 1, stratum_size) for i in range(min(20, stratum_size))
        ]
        source_counts = Counter(
            (*place(row), row.id, row.content) for row in strata[stratum]
        )
        assert Counter(row[4:] for row in rows) <= source_counts


def test_sample_is_deterministic_and_uniform(spark, crawl):
    records_df = read_table(spark, crawl.folder, "warc_records")
    sampled_rows = collect_rows(stratified_sample(records_df))
    assert_same_rows(
        stratified_sample(records_df.union(records_df).repartition(7)), sampled_rows
    )
    assert set(collect_rows(stratified_sample(records_df, seed=1))) != set(sampled_rows)
    strata = group_by(crawl.sound, lambda row: (row.content_type, row.status))
    large_strata = [rows for rows in strata.values() if len(rows) >= 100]
    first_half_keys = {
        place(row) for rows in large_strata for row in rows[: len(rows) // 2]
    }
    assert (
        0.25
        <= sum(row[4:6] in first_half_keys for row in sampled_rows)
        / (20 * len(large_strata))
        <= 0.75
    )


@pytest.mark.parametrize("column", ["format_label", "charset_label"])
def test_predicts_training_label_for_every_text(spark, tables, column):
    if column == "format_label":
        query, eligible_rows = reports.learned_plaintext_format, [
            row for row in tables.sound if row.kind == "plaintext"
        ]
    else:
        text_rows = (
            row
            for row in distinct(tables.records)
            if plain.sniff(row.payload) in (media.HTML, media.PLAIN)
        )
        query, eligible_rows = reports.learned_charset_guess, [
            row for row in text_rows if not row.payload.isascii()
        ]
    labels = get_latest_labels(tables, column)
    actual = collect_rows(query(spark, tables.folder))
    expected = [
        (*place(row), labels.get(place(row)), row.file_offset % 5 == 0)
        for row in eligible_rows
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    predictions = {row[:2]: row[4] for row in actual}
    assert set(predictions.values()) <= {
        label for _, _, label, held_out in expected if label and not held_out
    }
    for duplicates in group_by(eligible_rows, lambda row: row.payload).values():
        assert len({predictions[place(row)] for row in duplicates}) == 1


def test_accuracy_on_held_out_records(spark, data_root):
    assert (
        compute_accuracy(
            collect_rows(
                reports.learned_plaintext_format(spark, str(data_root / "sf0.1"))
            )
        )
        >= 0.88
    )
    charset_rows = collect_rows(
        reports.learned_charset_guess(spark, str(data_root / "sf0.1"))
    )
    assert (
        compute_accuracy(charset_rows) >= 0.85
        and compute_accuracy([row for row in charset_rows if row[2] != "utf-8"]) >= 0.6
    )


@pytest.mark.parametrize("different_labels", [1, 300])
def test_classifier_supports_one_or_many_classes(spark, different_labels):
    trigrams = [bytes(trigram) for trigram in itertools.product(b"!#$%&()", repeat=3)]
    rows = [
        make_warc_record(5 * i + 1, b"a%sb%s" % (trigrams[i], trigrams[i - 1]))
        for i in range(300)
    ]
    labels = [
        {"label_id": 1, **row, "format_label": str(i % different_labels)}
        for i, row in enumerate(rows)
    ]
    actual = collect_rows(
        learning.learn_formats(
            create_df(spark, rows, RECORD_SCHEMA),
            create_df(spark, labels, LABEL_SCHEMA),
        )
    )
    assert len(actual) == 300 and all(
        predicted == label for _, _, label, _, predicted in actual
    )


def test_predictions_can_be_filtered(spark, awkward):
    predictions_df = reports.learned_charset_guess(spark, awkward.folder)
    misclassified = [
        row for row in collect_rows(predictions_df) if row[2] not in (None, row[4])
    ]
    assert_same_rows(predictions_df.filter("label <> predicted"), misclassified)


def test_held_out_labels_do_not_leak_into_training(spark, crawl):
    records_df, labels_df = (
        read_table(spark, crawl.folder, name)
        for name in ("warc_records", "payload_labels")
    )
    is_held_out = F.col("file_offset") % 5 == 0
    corrupted_labels_df = labels_df.withColumn(
        "format_label", F.when(is_held_out, "false").otherwise(F.col("format_label"))
    )
    baseline = collect_rows(learning.learn_formats(records_df, labels_df).drop("label"))
    assert_same_rows(
        learning.learn_formats(records_df.repartition(3), corrupted_labels_df).drop(
            "label"
        ),
        baseline,
    )
    assert {
        row[4]
        for row in collect_rows(
            learning.learn_formats(records_df, labels_df.filter(is_held_out))
        )
    } == {None}


def test_transcodes_legacy_charsets_losslessly(spark):
    sentences = {
        "windows-1251": "в чащах юга жил бы цитрус",
        "koi8-r": "съешь же ещё этих мягких булок",
        "windows-1252": "où est le café, garçon",
        "windows-1257": "põdur šokolaad ja žürii",
    }
    pages = [
        (charset, f"<body><p>{text}".encode(charset))
        for charset, text in sentences.items()
    ]
    train_rows = [make_warc_record(1 + i, page) for i, (_, page) in enumerate(pages)]
    held_out_rows = [
        make_warc_record(10 * i, page, http_content_type="x; charset=utf-8")
        for i, (_, page) in enumerate(pages)
    ]
    records_df = create_df(
        spark,
        [
            *train_rows,
            *held_out_rows * 2,
            make_warc_record(7, "õige".encode()),
            make_warc_record(8, None),
        ],
        RECORD_SCHEMA,
    )
    labels = [
        {"label_id": 1, **row, "charset_label": charset}
        for row, charset in zip(train_rows, sentences)
    ]

    transcoded_df = learning.recode_legacy_texts(
        records_df, create_df(spark, labels, LABEL_SCHEMA)
    )
    assert_same_rows(
        transcoded_df.select("charset", "text", "lost_chars"),
        [(*pair, 0) for pair in sentences.items()] * 2,
    )
    fallback_df = learning.recode_legacy_texts(
        records_df, create_df(spark, [], LABEL_SCHEMA)
    )
    assert (
        collect_rows(fallback_df.selectExpr("charset", "lost_chars = garbled_chars"))
        == [("utf-8", True)] * 8
    )


def test_transcodes_all_invalid_utf8_texts(spark, tables):
    actual_by_key = {
        row[:2]: row
        for row in collect_rows(reports.legacy_charset_text(spark, tables.folder))
    }
    text_rows = (
        row for row in tables.sound if row.content_type in (media.HTML, media.PLAIN)
    )
    invalid_utf8_rows = [
        row
        for row in text_rows
        if row.payload.decode(errors="ignore").encode() != row.payload
    ]
    assert sorted(actual_by_key) == list(map(place, invalid_utf8_rows))
    for row in invalid_utf8_rows:
        *_, charset, _, _, text = actual_by_key[place(row)]
        decoded = (
            plain.decode(row.payload)
            if charset == "utf-8"
            else row.payload.decode(charset, "replace")
        )
        assert text == (
            plain.extract_html_text(decoded)
            if row.content_type == media.HTML
            else decoded
        )
