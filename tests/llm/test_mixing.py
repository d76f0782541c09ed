from collections import Counter

import numpy as np
import pytest

from crawlsift.llm import queries, splitting_tree
from crawlsift.llm.mixing import plan_mix, compute_source_targets
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def test_redistributes_excess_quota_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 100, "c": 400, None: 490, "e": 0}
    weights = {"a": 3, "b": 1, "c": 2, None: 2, "e": 1}
    assert compute_source_targets(sizes, weights, 1.5, 2) == {
        "a": 20,
        "b": 200,
        "c": 640,
        None: 640,
        "e": 0,
    }
    assert compute_source_targets({"a": 10, "b": 90}, {"a": 1}, 1, 2) == {
        "a": 20,
        "b": 0,
    }


@pytest.mark.parametrize("shard_count", [1, 2, 7, 64])
def test_assigns_each_block_once_across_balanced_shards(shard_count):
    quotas = np.array([500, 0, 1, 64, 17])
    shards = [
        list(zip(*splitting_tree.draw_blocks(quotas, shard, shard_count, 3)))
        for shard in range(shard_count)
    ]
    assert sorted(sum(shards, [])) == [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert max(map(len, shards)) - min(map(len, shards)) <= 1


def test_shard_allocation_matches_global_shuffle_mean_and_variance():
    counts = [
        splitting_tree.compute_shard_allocation(np.array([300, 700]), 3, 5, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(200 * 0.3, abs=0.5)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


def test_sample_sources_reach_target_word_counts(spark, sample_folder, sample):
    sizes = Counter()
    for _, text, _, source in sample:
        sizes[source] += len(split_words(text))
    targets = compute_source_targets(
        sizes, dict(zip(sorted(sizes), [3, 1, 2] * len(sizes))), 1.5, 2
    )
    assert sum(targets.values()) == pytest.approx(1.5 * sizes.total())

    usage = queries.source_mix(spark, sample_folder).collect()
    expected = [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, _, source in sample
    ]
    assert_same_rows([row[:4] for row in usage], expected)
    assert all(row.taken <= 2 * row.size for row in usage)
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == round(target)
        assert (
            sum(row.taken % row.size > 0 for row in usage if row.source == source) <= 1
        )


def test_mix_is_shuffled_and_independent_of_partitioning(spark, settings):
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 30), None, "aab"[doc_id % 3])
        for doc_id in range(300)
    ]

    def collect_mix(docs, seed=0):
        plan = plan_mix(
            docs, {"a": 1, "b": 1}, block_words=40, shard_blocks=30, seed=seed
        )
        return sorted(
            collect_rows(
                plan.documents().select("shard", "position", "source", "doc_id", "text")
            )
        )

    baseline = collect_mix(documents(spark, rows))
    settings("spark.sql.shuffle.partitions", 3)
    assert (
        collect_mix(documents(spark, rows[::-1], partitions=5))
        == baseline
        != collect_mix(documents(spark, rows), seed=1)
    )

    assert all(rows[doc_id][1].startswith(text) for *_, doc_id, text in baseline)
    assert [
        sum(len(split_words(row[4])) for row in baseline if row[2] == source)
        for source in "ab"
    ] == [2925, 2925]
    for shard in range(5):
        shard_rows = [row for row in baseline if row[0] == shard]
        assert [row[1] for row in shard_rows] == list(range(len(shard_rows)))
        assert (
            sum(prev[2] != curr[2] for prev, curr in zip(shard_rows, shard_rows[1:]))
            > len(shard_rows) / 4
        )


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows() + [(1, None, None, "only empty")]
    mix = plan_mix(
        with_clashing_columns(documents(spark, rows)),
        lambda sources: dict.fromkeys(sources, 1),
        scale=0.5,
    )
    usage = mix.usage().collect()
    assert_same_rows(
        [(row.doc_id, row.size) for row in usage],
        [(row[0], len(split_words(row[1]))) for row in rows],
    )
    assert all(row.taken == 2 * row.size for row in usage if row.source != "b")
    assert sum(row.taken for row in usage) == round(sum(row.size for row in usage) / 2)
    assert sum(len(split_words(row.text)) for row in mix.documents().collect()) == sum(
        row.taken for row in usage
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_mix_is_empty_when_input_has_no_text(spark, rows):
    mix = queries.plan_standard_mix(documents(spark, rows))
    assert collect_rows(mix.documents()) == []
    assert collect_rows(mix.usage().select("doc_id", "target", "taken")) == [
        (1, 0.0, 0)
    ] * len(rows)
