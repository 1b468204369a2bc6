"""Test batch job outputs, idempotency and crash recovery."""

import csv
import json
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from tests.builders import (
    MONDAY,
    NOON,
    make_alert,
    make_df,
    roster,
    collect_rows,
    values,
    write_lines,
)
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from watchfloor.jobs.analysis import analyse, publish_scorecard
from watchfloor.jobs.curate import curate, curate_from_csv
from watchfloor.jobs.export import export_raw_extract
from watchfloor.jobs.incremental import IncrementalLoad
from watchfloor.jobs.rebalance import plan_rebalance
from watchfloor.jobs.refresh import daily_refresh, read_run_log
from watchfloor.jobs.revisions import RevisedAlerts
from watchfloor.operators.reconcile import reconcile_totals
from watchfloor.plans import inputs, loads
from watchfloor.plans.catalog import get_reference_sql
from watchfloor.plans.sql import WITH_ALERTS
from watchfloor.sources.landing import read_inputs
from watchfloor.sources.partitioned import DatePartitionedTable
from watchfloor.sources.publication import AtomicPartitionedTable
from watchfloor.sources.stores import CatalogStore, CsvStore, ParquetStore
from watchfloor.streaming.revisions import RevisionStream

DAY = timedelta(days=1)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture
def lookups(spark):
    return make_df(spark, "assets", [{"asset_id": "web-1", "region": "NA"}]), roster(
        spark, ana="Day"
    )


@pytest.fixture(params=["parquet", "csv", "catalog"])
def store(spark, tmp_path, request):
    if request.param == "catalog":
        return CatalogStore(spark, str(tmp_path), "jobs_test")
    return {"parquet": ParquetStore, "csv": CsvStore}[request.param](
        spark, str(tmp_path)
    )


def data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def read_json_document(directory: Path) -> dict:
    (json_file,) = data_files(directory)
    return json.loads(json_file.read_text(encoding="utf-8"))


def test_stored_tables_and_reports_match_reference_sql(spark, odd_dir, tmp_path):
    curated_store = ParquetStore(spark, str(tmp_path / "curated"))
    quarantine = curate(*read_inputs(spark, odd_dir), curated_store)["quarantine"]
    tables = curated_store.read_curated()
    reports = analyse(tables, ParquetStore(spark, str(tmp_path / "reports")))
    reports["anomaly_analysis_findings"] = reports.pop("findings")
    for name, stored_df in {
        **tables,
        **reports,
        "quarantined_alerts": quarantine,
    }.items():
        assert_matches_sql(stored_df, odd_dir, get_reference_sql(name))


def test_full_reload_overwrites_all_previous_data(spark, lookups, store, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    curate(
        make_df(
            spark,
            "alerts",
            [
                make_alert(),
                make_alert(alert_timestamp=NOON + DAY),
                make_alert(severity=None),
            ],
        ),
        *lookups,
        store,
    )
    quarantine = curate(make_df(spark, "alerts", [make_alert()]), *lookups, store)[
        "quarantine"
    ]
    tables = store.read_curated()
    assert values(reconcile_totals(tables), "row_count", "alert_total") == [(1, 1)] * 6
    assert values(tables["alerts_enriched"], "alert_date", "region") == [(MONDAY, "NA")]
    assert quarantine.isEmpty()


def test_file_with_renamed_column_is_reported_and_quarantined(spark, tmp_path):
    header = "alert_id,alert_timestamp,time_to_triage_minutes"
    write_lines(
        tmp_path / "raw/alerts/good.csv",
        f"{header},severity",
        "A1,2025-03-03 10:00:00,5,Low",
    )
    write_lines(
        tmp_path / "raw/alerts/renamed.csv",
        f"{header},priority",
        "A2,2025-03-03 10:00:00,5,Low",
    )
    write_lines(
        tmp_path / "raw/assets/none.csv",
        "asset_id,asset_criticality,business_unit,region",
    )
    write_lines(tmp_path / "raw/roster/none.csv", "analyst_id,shift")
    counts = dict(
        curate_from_csv(
            str(tmp_path / "raw"), CsvStore(spark, str(tmp_path / "out"))
        ).collect()
    )
    assert (
        counts["ingested"],
        counts["valid"],
        counts["quarantined"],
        counts["alerts_enriched"],
    ) == (2, 1, 1, 1)
    quarantine = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert values(quarantine, "alert_id", "dq_reasons") == [("A2", ["bad_severity"])]
    report = spark.read.parquet(str(tmp_path / "out/schema_report")).filter(
        "file_name LIKE '%renamed.csv'"
    )
    assert {("severity", "missing"), ("priority", "unexpected")} <= set(
        values(report, "column_name", "finding")
    )


def test_export_is_sorted_by_timestamp_and_can_be_curated(
    spark, small_dir, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    export_raw_extract(*read_inputs(spark, small_dir), str(tmp_path / "raw"))
    timestamps = []
    for part_file in sorted(data_files(tmp_path / "raw/alerts")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            timestamps += [
                record["alert_timestamp"] for record in csv.DictReader(csv_file)
            ]
    assert timestamps == sorted(timestamps)
    curated_store = ParquetStore(spark, str(tmp_path / "curated"))
    curate_from_csv(str(tmp_path / "raw"), curated_store, multiline=True)
    for name, stored_df in curated_store.read_curated().items():
        assert_matches_sql(stored_df, small_dir, get_reference_sql(name))


def test_scorecard_is_single_document_preserving_nulls_and_empty_lists(
    spark, lookups, tmp_path
):
    tables = curate(
        make_df(spark, "alerts", [make_alert(false_positive=None)]),
        *lookups,
        ParquetStore(spark, str(tmp_path)),
    )
    for _ in range(2):
        publish_scorecard(tables, str(tmp_path))
    document = read_json_document(tmp_path / "scorecard")
    assert len(document) == 9
    assert document["kpi"] == {
        "total_alerts": 1,
        "fp_rate": None,
        "avg_triage_min": 10.0,
        "sla_breach_rate": 0.0,
    }
    assert document["daily_trend"] == [{"date": "2025-03-03", "count": 1}]
    assert document["anomalies"] == document["crit_asset_risk"] == []


def test_next_refresh_includes_late_alerts_and_drops_oldest_date(
    spark, lookups, tmp_path
):
    oldest_alert = make_alert(alert_timestamp=NOON - 89 * DAY)
    late_alert = make_alert(received_at=NOON + DAY)
    alerts = make_df(
        spark, "alerts", [make_alert(), oldest_alert, late_alert, late_alert]
    )
    for run_date in (MONDAY + DAY, MONDAY + 2 * DAY, MONDAY + 2 * DAY):
        daily_refresh(alerts, *lookups, run_date, str(tmp_path))
    run_log = read_run_log(spark, str(tmp_path)).orderBy("run_date")
    assert values(run_log, "total_alerts", "late_alerts") == [(2, 1), (3, 2)]
    assert read_json_document(tmp_path / "scorecard")["daily_trend"] == [
        {"date": "2025-03-03", "count": 3}
    ]
    assert (
        max(data_files(tmp_path), key=lambda file: file.stat().st_mtime).parent.name
        == "scorecard"
    )


def test_incremental_load_is_idempotent_and_writes_only_affected_partitions(
    spark, lookups, tmp_path
):
    load = IncrementalLoad(spark, str(tmp_path))
    load.submit(
        1,
        make_df(
            spark, "alerts", [make_alert(), make_alert(alert_timestamp=NOON + DAY)]
        ),
        *lookups,
    )
    unaffected_files = {
        file
        for file in data_files(tmp_path)
        if f"alert_date={MONDAY + DAY}" in file.parts
    }
    late_alerts = make_df(
        spark, "alerts", [make_alert(), make_alert(), make_alert(alert_id=None)]
    )
    # Simulate a first attempt that fails after writing the alerts but before updating the daily volumes.
    load.add_alerts(2, late_alerts, *lookups)
    load.submit(2, late_alerts, *lookups)
    volumes = load.daily_volume.read().orderBy("alert_date")
    assert values(volumes, "alert_count", "first_batch", "last_batch") == [
        (3, 1, 2),
        (1, 1, 1),
    ]
    assert (load.enriched.read().count(), load.quarantine.read().count()) == (4, 1)
    assert len(unaffected_files) == 2 and unaffected_files <= data_files(tmp_path)


def test_volumes_are_updated_without_reading_stored_alerts(spark, lookups, tmp_path):
    load = IncrementalLoad(spark, str(tmp_path))
    load.submit(
        1,
        make_df(spark, "alerts", [make_alert(), make_alert(source_system=None)]),
        *lookups,
    )
    for file in tmp_path.glob("alerts_enriched/*/*/*.parquet"):
        # Deliberately corrupt the files so that any attempt to read them fails.
        file.write_text("unreadable")
    load.submit(2, make_df(spark, "alerts", [make_alert(), make_alert()]), *lookups)
    volumes = load.daily_volume.read().orderBy("source_system")
    assert values(volumes, "source_system", "alert_count", "last_batch") == [
        (None, 1, 1),
        ("SIEM", 3, 2),
    ]


@pytest.fixture
def revised(spark, tmp_path):
    """Return a stored table with a duplicated alert on Monday and one alert on each of the next two days."""
    table = RevisedAlerts(spark, str(tmp_path))
    later_alerts = [
        make_alert(alert_id=f"A{days + 1}", alert_timestamp=NOON + days * DAY)
        for days in (1, 2)
    ]
    table.load(make_df(spark, "alerts", [make_alert(), make_alert(), *later_alerts]))
    return table


@pytest.fixture
def redating(spark):
    redated = make_alert(
        revision_id=5, alert_timestamp=NOON + DAY, assigned_analyst=None
    )
    return make_df(
        spark,
        "alert_revisions",
        [
            redated,
            make_alert(revision_id=4),
            redated,
            make_alert(revision_id=9, severity="Info"),
        ],
    )


def assert_redated(revised):
    assert values(
        revised.table.read().orderBy("alert_id"),
        "alert_date",
        "assigned_analyst",
        "revision_id",
    ) == [
        (MONDAY + DAY, None, 5),
        (MONDAY + DAY, "ana", None),
        (MONDAY + 2 * DAY, "ana", None),
    ]
    assert values(revised.quarantine.read(), "revision_id", "dq_reasons") == [
        (9, ["bad_severity"])
    ]


def date_partition_files(directory: Path) -> set[Path]:
    return set(directory.rglob("alert_date=*/part-*"))


def test_merge_moves_redated_alert_and_writes_each_partition_once(
    revised, redating, tmp_path
):
    files_before = date_partition_files(tmp_path)
    revised.merge(redating, batch_id=0)
    assert_redated(revised)
    assert [
        file.parent.name for file in date_partition_files(tmp_path) - files_before
    ] == [f"alert_date={MONDAY + DAY}"]
    assert files_before <= date_partition_files(tmp_path)


def test_replayed_and_stale_revisions_do_not_rewrite_partitions(
    spark, revised, redating, tmp_path
):
    revised.merge(redating, batch_id=0)
    files_after_merge = date_partition_files(tmp_path)
    revised.merge(redating, batch_id=0)
    stale_revisions = [
        make_alert(revision_id=1),
        make_alert(revision_id=2, severity=""),
    ]
    revised.merge(make_df(spark, "alert_revisions", stale_revisions), batch_id=1)
    assert date_partition_files(tmp_path) == files_after_merge
    assert sorted(values(revised.quarantine.read(), "revision_id")) == [2, 9]


def test_merge_recovers_from_partial_write_without_data_loss(
    revised, redating, monkeypatch
):
    original_overwrite = DatePartitionedTable.overwrite_dates

    def crash_after_partial_write(table, df):
        original_overwrite(table, df.limit(1))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            DatePartitionedTable, "overwrite_dates", crash_after_partial_write
        )
        revised.merge(redating, batch_id=0)
    assert values(revised.read().orderBy("alert_id"), "revision_id") == [5, None, None]
    revised.merge(redating, batch_id=0)
    assert_redated(revised)

    newer_revision = redating.limit(1).replace(5, 6, "revision_id")
    revised.merge(newer_revision, batch_id=1)
    revised.merge(redating, batch_id=0)
    assert 6 in values(revised.read(), "revision_id")


def test_micro_batch_does_not_read_stored_alerts_until_compaction(
    revised, redating, monkeypatch
):
    stream = RevisionStream(revised.spark, revised.output_dir, fold_every=2)
    with monkeypatch.context() as patch:
        patch.delattr(AtomicPartitionedTable, "read")
        stream.store_batch(redating, 0)
    stream.store_batch(redating.limit(0), 1)
    assert_redated(revised)
    assert revised.pending_batches() == 0


def test_catalog_load_rerun_reuses_table_location(spark, empty_dir):
    def load_and_get_locations():
        loads.curated_catalog_load(spark, empty_dir, "rerun_test")
        return {
            file.rsplit("/", 1)[0]
            for file in spark.table("rerun_test.kpi_summary").inputFiles()
        }

    assert load_and_get_locations() == load_and_get_locations()


def test_rejected_records_from_restored_files_keep_archived_file_name(
    spark, odd_dir, tmp_path
):
    raw_dir = inputs.restore_exports(spark, odd_dir, *inputs.LINE_ARCHIVES)
    curate_from_csv(
        raw_dir,
        CsvStore(spark, str(tmp_path)),
        names=inputs.load_export_names(spark, odd_dir),
    )
    for name in ("quarantine", "schema_report"):
        file_names = set(values(spark.read.parquet(str(tmp_path / name)), "file_name"))
        assert {"av/renamed.csv", "überall/" * 40 + "wider.csv"} <= file_names


def test_planned_reassignments_meet_workload_targets(spark, data_dir, tmp_path):
    alerts, _, analysts = read_inputs(spark, data_dir)
    plan = plan_rebalance(alerts, analysts, str(tmp_path))
    targets = plan["workload_targets"].collect()
    moves = plan["workload_moves"].collect()
    shift_by_analyst = dict(analysts.collect())
    assert moves and all(
        shift_by_analyst[move.old_analyst] == shift_by_analyst[move.new_analyst]
        for move in moves
    )
    assert Counter(move.old_analyst for move in moves) == Counter(
        {row.analyst_id: row.give_away for row in targets}
    )
    assert Counter(move.new_analyst for move in moves) == Counter(
        {row.analyst_id: row.take_over for row in targets}
    )
    backlog_sql = f"{WITH_ALERTS} SELECT alert_id, assigned_analyst FROM valid WHERE status IN ('Open', 'In Progress')"
    current_assignments = Counter(
        tuple(row.values()) for row in run_sql(data_dir, backlog_sql).to_pylist()
    )
    assert (
        Counter((move.alert_id, move.old_analyst) for move in moves)
        <= current_assignments
    )


def test_open_alerts_are_reassigned_before_in_progress_alerts(spark, tmp_path):
    alerts = [
        make_alert(
            alert_id="started", status="In Progress", alert_timestamp=NOON + 2 * DAY
        ),
        make_alert(alert_id="old", status="Open"),
        make_alert(alert_id="new", status="Open", alert_timestamp=NOON + DAY),
    ]
    plan = plan_rebalance(
        make_df(spark, "alerts", alerts),
        roster(spark, ana="Day", bo="Day", cy="Night"),
        str(tmp_path),
    )
    moves = plan["workload_moves"].select("alert_id", "new_analyst")
    assert_same_rows(collect_rows(moves), [{"alert_id": "new", "new_analyst": "bo"}])
