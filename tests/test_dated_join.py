"""Tests that enrichment and date-partitioned writes shuffle alerts once when the inventory is too large to broadcast."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import make_alert, make_df, roster, collect_rows, values
from tests.compare import assert_same_rows
from watchfloor.jobs.curate import publish_curated
from watchfloor.jobs.incremental import IncrementalLoad
from watchfloor.jobs.replay import ReplayableLoad
from watchfloor.operators import joins
from watchfloor.operators.enrich import alerts_enriched
from watchfloor.sources import partitioned, stores
from watchfloor.sources.publication import AtomicTableSet


@pytest.fixture
def facts(spark):
    """Build skewed facts: a third of the rows are identical. Of the rest, half have a null key and a few a null date."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 700) END AS key"
    day_expr = "CASE WHEN id % 3 = 0 THEN DATE '2025-03-20' WHEN id > 50 THEN DATE '2025-03-03' + int(id % 40) END AS day"
    return spark.range(30_000, numPartitions=32).selectExpr(key_expr, day_expr)


def make_lookup(spark, num_rows):
    key_expr = "CASE WHEN id < 2 THEN 'hot' WHEN id > 3 THEN string(id) END AS key"
    return spark.range(num_rows).selectExpr(key_expr, "id AS attribute")


@pytest.mark.parametrize("lookup_rows", [0, 500, 20_000])
def test_salted_join_matches_plain_left_join(spark, facts, lookup_rows):
    lookup_df = make_lookup(spark, lookup_rows)
    joined_df = joins.salted_join_by_date(
        facts, lookup_df, ["key"], F.col("day"), task_rows=1000
    )
    assert_same_rows(
        collect_rows(joined_df), collect_rows(facts.join(lookup_df, "key", "left"))
    )


def test_salted_join_splits_skewed_date_and_keeps_other_dates_in_few_tasks(
    spark, facts
):
    lookup_df = make_lookup(spark, 500).filter("attribute > 0")
    joined_df = joins.salted_join_by_date(
        facts, lookup_df, ["key"], F.col("day"), task_rows=1000
    )
    assignments = values(
        joined_df.withColumn("task", F.spark_partition_id()), "day", "task"
    )
    *other_task_counts, skewed_task_count = sorted(
        Counter(day for day, _ in set(assignments)).values()
    )
    assert max(other_task_counts) <= 2 and skewed_task_count >= 10
    assert max(Counter(task for _, task in assignments).values()) < 1500


def test_small_batch_with_large_lookup_uses_one_task_per_date(spark, facts, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = joins.salted_join_by_date(
        facts, make_lookup(spark, 20_000), ["key"], F.col("day")
    )
    assignments = set(
        values(joined_df.withColumn("task", F.spark_partition_id()), "day", "task")
    )
    assert len(assignments) == len({day for day, _ in assignments})


def publish(spark, folder, alerts, *lookups):
    publish_curated(alerts, *lookups, AtomicTableSet(spark, folder), 1)
    return AtomicTableSet(spark, folder).current().read_curated()["alerts_enriched"]


def add_batch(spark, folder, alerts, *lookups):
    loader = IncrementalLoad(spark, folder)
    loader.add_alerts(1, alerts, *lookups)
    return loader.enriched.read().drop("batch_id")


def load_for_repair(spark, folder, alerts, *lookups):
    loader = ReplayableLoad(spark, folder, *lookups)
    loader.load(alerts)
    return loader.enriched.read().drop("batch_id")


@pytest.mark.parametrize("job", [publish, add_batch, load_for_repair])
def test_load_job_shuffles_alerts_once(
    spark, tmp_path, configure, monkeypatch, capsys, job
):
    alerts_df = make_df(
        spark,
        "alerts",
        [make_alert(alert_id=f"A{n}", asset_id=f"pc-{n % 7}") for n in range(60)],
    )
    assets_df = make_df(
        spark,
        "assets",
        [{"asset_id": f"pc-{n}", "business_unit": f"unit {n}"} for n in range(5)],
    )
    lookups = assets_df, roster(spark, ana="Day")
    expected = collect_rows(alerts_enriched(alerts_df, *lookups))
    original_writer_by_date = partitioned.writer_by_date

    def explain_and_create_writer(df, *args):
        df.explain("formatted")
        return original_writer_by_date(df, *args)

    for module in (partitioned, stores):
        monkeypatch.setattr(module, "writer_by_date", explain_and_create_writer)
    # Treat only the roster as small enough to broadcast.
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(
        joins, "fits_broadcast", lambda df, _: "asset_id" not in df.columns
    )
    stored_df = job(spark, str(tmp_path), alerts_df, *lookups)
    assert (
        len(re.findall(r"\) Exchange\nInput .*alert_id", capsys.readouterr().out)) == 1
    )
    assert_same_rows(collect_rows(stored_df), expected)
