"""Test hash ring sharding against a reference that assigns rows sequentially."""

from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ebbline.llm.sharding import assign_shards, build_hash_ring, write_shards


def test_overflow_rows_go_to_next_shard_with_capacity(spark, many_partitions):
    df = spark.range(1003).select(
        F.col("id").alias("doc_id"), F.xxhash64("id").alias("angle")
    )
    actual = sorted(
        assign_shards(df, 5, virtual_nodes=3).collect(), key=lambda row: row.angle
    )
    points, owners = build_hash_ring(spark, 5, 3)
    capacity = [201, 201, 201, 200, 200]
    expected = {}
    overflow = []
    for row in actual:
        primary_shard = owners[bisect_left(points, row.angle) % 15]
        if capacity[primary_shard]:
            expected[row.doc_id], capacity[primary_shard] = (
                primary_shard,
                capacity[primary_shard] - 1,
            )
        else:
            overflow.append(row)
    for row in overflow:
        shard = next(
            n for n in (owners * 2)[bisect_left(points, row.angle) :] if capacity[n]
        )
        expected[row.doc_id], capacity[shard] = shard, capacity[shard] - 1
    assert overflow and {row.doc_id: row.shard for row in actual} == expected


def test_adding_shard_reassigns_few_rows(spark):
    df = spark.range(20_000).toDF("doc_id")
    before, after = (dict(assign_shards(df, n).drop("slot").collect()) for n in (8, 9))
    assert sum(before[n] != after[n] for n in before) / len(before) < 0.18


def test_shards_stay_balanced_with_skewed_key_and_edge_case_rows(docs, rows, tmp_path):
    sharded_df = assign_shards(docs, 8, key_col="text")
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    write_shards(sharded_df, str(tmp_path / "shards"))
    actual = pq.read_table(tmp_path / "shards").to_pylist()
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert {(row["angle"], row["_id"]) for row in actual} == {("angle", "_id")}
    slots_by_shard = [
        sorted(row["slot"] for row in actual if row["shard"] == n) for n in range(8)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
