"""Scalability tests for predicate pushdown, broadcast size limits and data skew handling."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_rows, values
from tests.compare import assert_matches_sql, assert_same_rows
from watchfloor.operators.joins import (
    find_hot_buckets,
    lookup_join,
    prefilter,
    with_file_split,
)
from watchfloor.operators.ordering import number_rows, sort_by_keys
from watchfloor.operators.periods import filter_reporting_period
from watchfloor.plans import inputs
from watchfloor.plans.catalog import QUERIES, get_reference_sql
from watchfloor.sources.files import list_folder
from watchfloor.sources.scratch import new_scratch_path, get_scratch_dir, staged
from watchfloor.sources.stores import ParquetStore


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and AQE partition coalescing so small tables get large-table plans."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates of one hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    return spark.range(30_000, numPartitions=64).selectExpr(key_expr)


def largest_task_share(df):
    partition_sizes = Counter(
        values(df.select(F.spark_partition_id().alias("task")), "task")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 10**9])
def test_lookup_join_matches_plain_join(spark, skewed, how, broadcast_bytes):
    key_expr = "CASE WHEN id < 2 THEN 'hot' WHEN id > 3 THEN string(id) END AS key"
    lookup_df = spark.range(9_000).selectExpr(key_expr, "id AS attribute")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how, broadcast_bytes)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed.join(lookup_df, "key", how))
    )


def test_shuffle_lookup_join_spreads_hot_and_null_keys(spark, skewed, as_if_large):
    lookup_df = spark.range(9_000).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS attribute"
    )
    assert largest_task_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_task_share(lookup_join(skewed, lookup_df, ["key"])) < 1 / 4


def test_file_split_salt_spreads_duplicate_rows(spark, skewed, tmp_path, as_if_large):
    skewed.write.parquet(str(tmp_path / "facts"))
    facts_df = with_file_split(spark.read.parquet(str(tmp_path / "facts")))
    lookup_df = spark.range(9_000).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS attribute"
    )
    assert largest_task_share(lookup_join(facts_df, lookup_df, ["key"])) < 1 / 4


def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(
    spark, skewed, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    wide_df = spark.range(10).selectExpr(
        "string(id) AS key", "repeat('x', 1000) AS attribute"
    )
    assert "SortMergeJoin" not in plan_of(
        lookup_join(skewed, wide_df, ["key"], broadcast_bytes=20_000)
    )
    assert "SortMergeJoin" in plan_of(
        lookup_join(skewed, wide_df, ["key"], broadcast_bytes=10_000)
    )


def test_prefilter_is_skipped_when_it_requires_shuffle(spark, skewed, configure):
    keys_df = spark.range(2).selectExpr("'hot' AS key")
    assert prefilter(skewed, keys_df).count() == 10_000
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert prefilter(skewed, keys_df) is skewed


@pytest.mark.parametrize("content", ["id", "int(id < 0) AS identical"])
def test_skewed_date_partition_is_written_by_multiple_tasks(
    spark, tmp_path, configure, content
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    df = spark.range(200_000, numPartitions=16).selectExpr(
        content, "DATE '2025-03-03' + int(id < 100) AS alert_date"
    )
    ParquetStore(spark, str(tmp_path)).write("alerts", df, by_date=True)
    file_counts = Counter(file.parent.name for file in tmp_path.rglob("part-*"))
    assert (
        file_counts["alert_date=2025-03-03"] > 4
        and file_counts["alert_date=2025-03-04"] == 1
    )


def test_find_hot_buckets_returns_only_skewed_buckets(skewed):
    hot_buckets = find_hot_buckets(skewed, ["key"], 0.01).collect()
    assert [
        bucket.bucket_rows / bucket.total_rows for bucket in hot_buckets
    ] == pytest.approx([1 / 3, 1 / 3], abs=0.001)


def test_sorting_and_row_numbering_spread_duplicate_rows(skewed, as_if_large):
    assert largest_task_share(sort_by_keys(skewed, "key")) < 1 / 5
    numbered_rows = sorted(values(number_rows(skewed, "key"), "position", "key"))
    assert numbered_rows == list(
        enumerate(values(skewed.orderBy("key"), "key"), start=1)
    )


@pytest.mark.parametrize(
    "name",
    [
        "alerts_enriched",
        "alert_timeline",
        "anomaly_drilldown",
        "duplicate_alert_audit",
        "read_assets_csv",
        "restate_daily_kpis",
        "triage_percentiles",
        "noisiest_assets_by_unit",
        "cross_source_correlation",
        "curated_etl_from_csv",
        "alert_revision_upsert",
        "stream_asset_storms",
        "report_star_schema",
    ],
)
def test_large_table_plans_match_reference_sql(spark, odd_dir, as_if_large, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, get_reference_sql(name))


def test_validation_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, plan_of
):
    plan = plan_of(QUERIES["daily_volume_by_source"](spark, small_dir))
    pushed_filters, columns = re.search(
        r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan
    ).groups()
    assert (
        "In(severity" in pushed_filters
        and "GreaterThanOrEqual(time_to_triage_minutes" in pushed_filters
    )
    assert len(columns.split(",")) == 5


@pytest.mark.parametrize("name", ["false_positive_model", "sla_breach_risk_model"])
def test_cutoff_is_pushed_through_salted_join_to_every_scan(
    spark, odd_dir, as_if_large, plan_of, name
):
    scans = re.findall(
        r"FileScan.*/alerts\.parquet.*PushedFilters: \[(.*)\], ",
        plan_of(QUERIES[name](spark, odd_dir)),
    )
    assert scans and all(
        "GreaterThanOrEqual(alert_timestamp" in pushed_filters
        for pushed_filters in scans
    )


def test_caller_filter_is_pushed_through_salted_joins_to_wide_scan(
    spark, odd_dir, as_if_large, plan_of
):
    recent_df = QUERIES["alerts_enriched"](spark, odd_dir).filter(
        "alert_timestamp >= TIMESTAMP_NTZ '2025-03-01'"
    )
    scans = re.findall(
        r"/alerts\.parquet.*PushedFilters: \[(.*)\], ReadSchema: .*alert_type",
        plan_of(recent_df),
    )
    assert len(scans) == 1 and "GreaterThanOrEqual(alert_timestamp" in scans[0]


def test_correlation_uses_single_scan_and_no_joins(
    spark, small_dir, as_if_large, plan_of
):
    plan = plan_of(QUERIES["cross_source_correlation"](spark, small_dir))
    assert "alerts.parquet" not in plan and "Join" not in plan
    assert plan.count("FileScan") == plan.count("hashpartitioning(asset_id") == 1


def test_suppression_avoids_per_ticket_hash_aggregate(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["suppression_what_if"](spark, odd_dir))
    asset_grouping_keys = re.findall(
        r"HashAggregate\(keys=\[([^\]]*asset_id[^\]]*)\]", plan
    )
    assert len(asset_grouping_keys) == 2 and not any(
        "window_minutes" in keys for keys in asset_grouping_keys
    )


def test_incidents_avoid_per_incident_hash_aggregate_and_extra_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(QUERIES["asset_incidents"](spark, odd_dir))
    assert not re.search(r"HashAggregate\(keys=\[[^\]]*incident", plan)
    assert plan.count("Exchange") == 2


def test_salting_preserves_column_pruning(spark, small_dir, as_if_large, plan_of):
    assert "alert_type" not in plan_of(QUERIES["scorecard_matrix"](spark, small_dir))


def test_reporting_period_prunes_row_groups_and_partitions(
    spark, odd_dir, tmp_path, plan_of
):
    assert "GreaterThanOrEqual(alert_timestamp" in plan_of(
        QUERIES["reporting_period_kpis"](spark, odd_dir)
    )
    stored_df = ParquetStore(spark, str(tmp_path)).write(
        "alerts_enriched", inputs.enriched(spark, odd_dir), by_date=True
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*2025-02-11",
        plan_of(filter_reporting_period(stored_df, inputs.PERIOD_END)),
    )


def test_staged_result_is_cleaned_up_on_exception(spark):
    with pytest.raises(KeyError), staged(spark.range(3)) as df:
        staging_dir = df.inputFiles()[0].rsplit("/", 1)[0]
        assert list_folder(spark, staging_dir)
        raise KeyError
    assert not list_folder(spark, staging_dir)


def session_stub(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_uses_cluster_checkpoint_dir():
    assert new_scratch_path(session_stub("yarn", "hdfs:///shared/"), "raw").startswith(
        "hdfs:///shared/watchfloor/raw-"
    )


def test_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(session_stub("yarn", None))
