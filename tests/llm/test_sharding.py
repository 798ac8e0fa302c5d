"""Test shard assignment against the optimal partitioning computed by dynamic programming."""

import random
import re
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, groupby

import pandas as pd
import pytest

from matchspark.errors import InputError
from matchspark.llm import queries, sharding
from matchspark.llm.sharding import assign_shards, plan_shards, write_shards
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    physical_plan,
    prose,
    with_conflicting_columns,
)


def optimal_max_shard_size(sizes, n_shards):
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def solve(n_groups, shards_left):
        if shards_left == 1 or n_groups == 0:
            return prefix_sums[n_groups]
        return min(
            max(solve(i, shards_left - 1), prefix_sums[n_groups] - prefix_sums[i])
            for i in range(n_groups)
        )

    return solve(len(sizes), n_shards)


def validate_and_measure_shards(plan, group_col, n_shards):
    """Assert that slots are contiguous and groups are unsplit and ordered; return the shard and group sizes."""
    plan = plan.sort_values(["shard", "slot"])
    assert plan.slot.tolist() == plan.groupby("shard").cumcount().tolist()
    groups = plan.groupby(group_col, sort=False)
    assert (
        len(list(groupby(plan[group_col]))) == len(groups)
        and (groups.shard.nunique() == 1).all()
    )
    assert (
        groups.doc_id.min().is_monotonic_increasing
        and groups.doc_id.is_monotonic_increasing.all()
    )
    assert sorted(set(plan.shard)) == list(range(min(n_shards, len(groups))))
    return plan.groupby("shard")["size"].sum().tolist(), groups["size"].sum().tolist()


def run_assign_shards(spark, rows, n_shards):
    df = spark.createDataFrame(rows, "doc_id long, family long, size long")
    return assign_shards(
        df, n_shards, size="size", group="family", order="doc_id"
    ).toPandas()


@pytest.mark.parametrize(
    ("seed", "shards", "block_rows"), [(0, 7, 16), (1, 3, 1), (2, 25, 50), (3, 1, 16)]
)
def test_minimizes_max_shard_size(
    spark, monkeypatch, many_partitions, seed, shards, block_rows
):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", block_rows)
    rng = random.Random(seed)
    rows = [(i, rng.randrange(90), int(rng.lognormvariate(3, 2))) for i in range(130)]
    shard_sizes, group_sizes = validate_and_measure_shards(
        run_assign_shards(spark, rows, shards), "family", shards
    )
    assert sum(shard_sizes) == sum(row[2] for row in rows) and max(
        shard_sizes
    ) == optimal_max_shard_size(group_sizes, shards)


@pytest.mark.usefixtures("nothing_is_small")
def test_skewed_group_leaves_other_shards_balanced(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 128)
    rows = [(i, -1 if i % 3 == 0 else i // 2, 10) for i in range(600)]
    shard_sizes, _ = validate_and_measure_shards(
        run_assign_shards(spark, rows, 6), "family", 6
    )
    assert shard_sizes == [2000, 800, 800, 800, 800, 800]


def test_equal_sizes_produce_no_empty_shards(spark):
    assert validate_and_measure_shards(
        run_assign_shards(spark, [(i, i, 5) for i in range(9)], 8), "family", 8
    )[0] == [10, *[5] * 7]


def test_handles_null_sizes_and_groups(spark):
    plan = run_assign_shards(
        spark, [(1, None, None), (2, 5, 4), (3, None, -7), (4, 6, 4)], 2
    ).sort_values("doc_id")
    assert list(zip(plan.shard, plan.slot)) == [(0, 0), (0, 2), (0, 1), (1, 0)]


def test_writes_edge_case_documents_to_planned_slots(spark, tmp_path):
    long_text = prose(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "é😀"),
        (3, "é😀"),
        (None, "no id"),
        (3, "other"),
        (9, long_text),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        "size",
        "shard",
        "slot",
        "text_digest",
    )
    path = str(tmp_path / "shards")
    plan = write_shards(docs, path, 40).collect()
    encoded = [(text or "").encode() for _, text in rows]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data))
        for (doc_id, _), data in zip(rows, encoded)
    ]
    assert Counter(row[:3] for row in plan) == Counter(expected)
    stored = {
        (row.shard, row.slot): (row.doc_id, row.text)
        for row in spark.read.parquet(path).collect()
    }
    assert [stored[0, 0], stored[1, 0], stored[1, 1], stored[4, 0]] == [
        (None, "no id"),
        (1, ""),
        (2, ""),
        (9, long_text),
    ]
    checksums = {
        location: zlib.crc32(text.encode()) for location, (_, text) in stored.items()
    }
    assert checksums == {(row.shard, row.slot): row.text_crc32 for row in plan}


def test_handles_empty_input_and_rejects_invalid_shard_count(spark):
    assert plan_shards(spark.createDataFrame([], DOCUMENT_SCHEMA), 4).collect() == []
    with pytest.raises(InputError, match="at least one shard"):
        plan_shards(spark.createDataFrame([], DOCUMENT_SCHEMA), 0)


def test_query_minimizes_shard_capacity_without_python_udfs(spark, medium_dir):
    result = queries.balanced_shards(spark, medium_dir)
    plan = result.toPandas().merge(
        pd.read_parquet(f"{medium_dir}/documents.parquet"), how="outer"
    )
    assert plan["size"].tolist() == [len(text.encode()) + 16 for text in plan.text]
    shard_sizes, group_sizes = validate_and_measure_shards(plan, "text", 40)
    loads = [0]
    for size in group_sizes:
        loads[-1:] = (
            [loads[-1] + size]
            if loads[-1] + size < max(shard_sizes)
            else [loads[-1], size]
        )
    assert len(loads) > 40 or max(shard_sizes) == max(group_sizes)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
