from collections import Counter

import pytest
from pyspark.sql import functions as F

from crawlsift.llm import queries
from crawlsift.llm.sharding import (
    assign_shards,
    fill_table,
    make_shard_names,
    write_shards,
)
from tests.llm.corpus import documents, make_edge_case_rows, with_clashing_columns
from tests.support import assert_same_rows, get_query_plan, collect_rows


def assign_slots_to_shards(shards: list[str], table_size: int = 10_007) -> list[str]:
    return [shards[shard_index] for shard_index in fill_table(shards, table_size)]


def test_slot_assignment_is_balanced_and_independent_of_shard_order():
    shards = make_shard_names(30)
    assert set(Counter(assign_slots_to_shards(shards)).values()) == {333, 334}
    assert assign_slots_to_shards(shards) == assign_slots_to_shards(shards[::-1])


def test_removing_a_shard_reassigns_few_other_slots():
    shards = make_shard_names(30)
    reassigned = [
        before
        for before, after in zip(
            assign_slots_to_shards(shards), assign_slots_to_shards(shards[1:])
        )
        if before not in (after, shards[0])
    ]
    assert len(reassigned) < 0.02 * 10_007


@pytest.mark.parametrize(
    "shards, size",
    [([], 7), (["a", "a"], 7), (["a"], 9), (list("abc"), 2), (["a"], 2**31 - 1)],
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ValueError):
        fill_table(shards, size)


def test_assigns_shards_by_hash_slot_without_shuffle_or_python_udf(spark):
    shards = make_shard_names(5)
    assigned_df = assign_shards(
        spark.range(5000).toDF("doc_id"), shards, table_size=503
    )
    actual = collect_rows(assigned_df.withColumn("hash", F.xxhash64("doc_id")))
    lookup_table = assign_slots_to_shards(shards, 503)
    assert all(
        (slot, shard) == (key_hash % 503, lookup_table[key_hash % 503])
        for _, slot, shard, key_hash in actual
    )
    assert all(
        900 < count < 1100 for count in Counter(row[2] for row in actual).values()
    )
    assert not any(
        node in get_query_plan(assigned_df)
        for node in (" Exchange", "Python", "Arrow", "RDD")
    )


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    rows = make_edge_case_rows()
    assigned_df = assign_shards(
        with_clashing_columns(documents(spark, rows)), ["1", "a/b", "c"], table_size=101
    )
    written_df = write_shards(assigned_df, str(tmp_path / "shards"))
    assert_same_rows(written_df.select("doc_id", "text", "lang", "source"), rows)
    assert_same_rows(
        written_df.select("doc_id", "shard"),
        collect_rows(assigned_df.select("doc_id", "shard")),
    )
    assert written_df.select("doc_id", "shard").distinct().count() == len(
        {row[0] for row in rows}
    )


def test_sample_shards_list_every_document_with_byte_size(spark, sample_folder, sample):
    shards_df = queries.document_shards(spark, sample_folder)
    assert_same_rows(
        shards_df.select("doc_id", "n_bytes"),
        [(row[0], len(row[1].encode())) for row in sample],
    )


def test_empty_table(spark, tmp_path):
    assert (
        collect_rows(
            write_shards(
                assign_shards(documents(spark, []), ["a"]), str(tmp_path / "shards")
            )
        )
        == []
    )
