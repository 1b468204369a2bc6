"""Tests for lookup table balance and stability, and for assigning rows to shards."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import values
from tests.llm.corpus import make_documents
from watchfloor.llm.queries import shard_documents
from watchfloor.llm.sharding import assign_shards, build_lookup_table, write_shards


@pytest.mark.parametrize(("shards", "size"), [(1, 2), (7, 7), (3, 7), (256, 65_537)])
def test_slot_counts_differ_by_at_most_one(shards, size):
    counts = Counter(build_lookup_table(shards, size))
    assert (
        counts.keys() == set(range(shards))
        and max(counts.values()) - min(counts.values()) <= 1
    )


def test_removing_shard_reassigns_few_slots_among_remaining_shards():
    before = build_lookup_table(20)
    after = build_lookup_table([shard for shard in range(20) if shard != 7])
    reassigned_count = sum(old != new for old, new in zip(before, after) if old != 7)
    assert 7 not in after and reassigned_count / len(before) < 0.01


@pytest.mark.parametrize(("shards", "size"), [(2, 9), (8, 7), (0, 7), (2, 2**31 - 1)])
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assigns_documents_to_shards_by_slot_without_shuffle(spark, sample_dir, capsys):
    sharded_df = shard_documents(spark, sample_dir)
    shard_by_slot = build_lookup_table(256)
    assignments = values(sharded_df, "doc_id", "slot", "shard")
    assert len({doc_id for doc_id, _, _ in assignments}) == len(assignments) == 1000
    assert all(shard_by_slot[slot] == shard for _, slot, shard in assignments)
    sharded_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_colocates_null_and_duplicate_keys_and_preserves_other_columns(spark, tmp_path):
    docs_df = make_documents(
        spark, [(None, None), (None, "x" * 10**6), (1, ""), (1, "")]
    ).withColumn("shard", F.lit("old"))
    sharded_df = assign_shards(docs_df, 5, size=101)
    assert (
        sharded_df.count() == 4
        and sharded_df.select("doc_id", "shard").distinct().count() == 2
    )
    assert sharded_df.columns == [*docs_df.columns[:-1], "slot", "shard"]
    write_shards(sharded_df, str(tmp_path / "shards"))
    partition_dirs = {path.name for path in tmp_path.glob("shards/shard=*")}
    assert partition_dirs == {f"shard={shard}" for shard in values(sharded_df, "shard")}
    assert assign_shards(make_documents(spark), 5).isEmpty()
