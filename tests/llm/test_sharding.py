"""Test lookup table balance and stability, and the assignment of rows to shards."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from locusflow.llm.sharding import (
    assign_shards,
    sort_by_shard,
    build_lookup_table,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus, collect_sorted_tuples


@pytest.mark.parametrize("n_shards", [1, 7, 64, 300])
def test_slot_counts_differ_by_at_most_one(n_shards):
    table = build_lookup_table(n_shards)
    slot_counts = Counter(table)
    assert all(len(table) % divisor for divisor in range(2, 200))
    assert sorted(slot_counts) == list(range(n_shards))
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_slot_counts_are_proportional_to_weights():
    slot_counts = Counter(build_lookup_table({3: 1, 5: 2, 9: 7}))
    assert [slot_counts[shard] for shard in (3, 5, 9)] == pytest.approx(
        [1000.7, 2001.4, 7004.9], abs=2
    )


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_lookup_table(20)
    after = build_lookup_table({shard: 1 for shard in range(20) if shard != 4})
    assert sum(old not in (new, 4) for old, new in zip(before, after)) < 0.02 * len(
        before
    )


@pytest.mark.parametrize("arguments", [(0,), ({1: 0},), (20, 5), (4, 1 << 22)])
def test_build_lookup_table_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        build_lookup_table(*arguments)


def test_assign_shards_matches_lookup_table_and_preserves_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((i, "text") for i in range(-500, 500)),
        (None, "a"),
        (None, "a"),
    ]
    docs = create_corpus(spark, rows)
    sharded_df = assign_shards(docs.selectExpr("*", "'old' AS SHARD"), 8)
    assert sharded_df.columns == [*docs.columns, "shard"]
    assert collect_sorted_tuples(sharded_df.drop("shard")) == collect_sorted_tuples(
        docs
    )

    table = build_lookup_table(8)
    hashed_rows = sharded_df.selectExpr(
        "xxhash64(0, string(doc_id))", "shard"
    ).collect()
    assert all(shard == table[key_hash % len(table)] for key_hash, shard in hashed_rows)
    assert min(Counter(shard for _, shard in hashed_rows).values()) > 90


@pytest.mark.parametrize("n_rows", [0, 200])
def test_shards_are_written_as_partition_directories(spark, tmp_path, n_rows):
    sharded_df = assign_shards(
        create_corpus(spark, [(i, f"text {i}") for i in range(n_rows)]), 4
    )
    assert collect_sorted_tuples(
        write_shards(sharded_df, str(tmp_path / "out"))
    ) == collect_sorted_tuples(sharded_df)
    expected_dirs = {f"shard={row.shard}" for row in sharded_df.collect()}
    assert {path.name for path in tmp_path.glob("out/shard=*")} == expected_dirs


def test_write_order_separates_duplicates_regardless_of_input_partitioning(
    spark, tmp_path
):
    sharded_df = assign_shards(
        create_corpus(spark, [(i // 2, f"text {i // 2}") for i in range(2000)]), 2
    )

    def write_and_read_ids(df, name, seed=0):
        write_shards(df, str(tmp_path / name), seed)
        files = sorted(tmp_path.glob(f"{name}/shard=*/*.parquet"))
        return [i for file in files for i in pq.read_table(file)["doc_id"].to_pylist()]

    written_ids = write_and_read_ids(sharded_df, "first")
    assert sorted(written_ids) == [i // 2 for i in range(2000)]
    assert sum(a == b for a, b in zip(written_ids, written_ids[1:])) < 20
    assert write_and_read_ids(sharded_df.repartition(5), "again") == written_ids
    assert write_and_read_ids(sharded_df, "reseeded", seed=1) != written_ids


def test_hot_key_rows_are_split_across_tasks(spark_with):
    spark = spark_with({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = create_corpus(spark, [(None, f"text {i}") for i in range(2000)])
    sorted_df = sort_by_shard(
        assign_shards(docs.selectExpr("*", "map(1, text) AS notes"), 4)
    )
    rows = sorted_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len(rows) == 2000
    assert len({row.shard for row in rows}) == 1
    assert max(Counter(row.task for row in rows).values()) < 500
