"""Tests for read consistency and crash recovery in publishing, compaction, version history, replay and retention."""

from datetime import datetime, timedelta

import pytest

from tests.builders import MONDAY, NOON, make_alert, make_df, roster, values
from watchfloor.jobs.curate import RUN_SCHEMA, publish_curated
from watchfloor.jobs.incremental import IncrementalLoad
from watchfloor.jobs.inventory import InventoryHistory
from watchfloor.jobs.replay import ReplayableLoad
from watchfloor.jobs.retention import RetainedAlerts
from watchfloor.jobs.star_schema import DIM_DATE, StarSchema
from watchfloor.operators.reconcile import reconcile_totals
from watchfloor.operators.revisions import (
    get_alerts_as_of,
    compute_scorecard_as_of,
    build_version_history,
)
from watchfloor.schemas import CURATED_SCHEMAS
from watchfloor.sources import publication
from watchfloor.sources.partitioned import BatchTable, DatePartitionedTable
from watchfloor.sources.publication import AtomicTableSet

DAY = timedelta(days=1)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture
def lookups(spark):
    return make_df(spark, "assets", [{"asset_id": "web-1", "region": "NA"}]), roster(
        spark, ana="Day"
    )


@pytest.fixture
def stop_at(monkeypatch):
    """Return a helper that runs a job and simulates a crash on the first call to the given step."""

    def crash(*_):
        raise SimulatedCrash

    def run(target, step_name, job):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(target, step_name, crash)
            job()

    return run


def test_publish_is_atomic_and_retains_only_two_versions(
    spark, lookups, tmp_path, stop_at
):
    table_set = AtomicTableSet(spark, str(tmp_path))

    def publish(run_id):
        publish_curated(
            make_df(spark, "alerts", [make_alert()] * run_id),
            *lookups,
            table_set,
            run_id,
        )

    def read_run_id_and_totals():
        store = table_set.current()
        return values(store.read("run", RUN_SCHEMA), "run_id") + values(
            reconcile_totals(store.read_curated()), "alert_total"
        )

    with pytest.raises(FileNotFoundError):
        table_set.current()
    publish(1)
    stop_at(publication, "touch", lambda: publish(2))
    assert read_run_id_and_totals() == [1] * 7
    publish(3)
    assert (
        read_run_id_and_totals() == [3] * 7
        and len(list(tmp_path.rglob("kpi_summary"))) == 2
    )


def test_compaction_preserves_rows_after_crash_and_batch_retry(
    spark, lookups, tmp_path, stop_at
):
    job = IncrementalLoad(spark, str(tmp_path))
    batch_df = make_df(
        spark,
        "alerts",
        [make_alert(), make_alert(), make_alert(alert_timestamp=NOON + DAY)],
    )

    def read_enriched_rows():
        return sorted(values(job.enriched.read(), "alert_date", "batch_id", "region"))

    def list_batch_partitions(day):
        return sorted(
            path.name
            for path in tmp_path.glob(f"alerts_enriched/alert_date={day}/batch_id=*")
        )

    for batch_id in (1, 2):
        job.add_alerts(batch_id, batch_df, *lookups)
    expected = read_enriched_rows()
    stop_at(BatchTable, "_replace_from", lambda: job.enriched.compact(MONDAY + DAY))
    # Simulate the crash occurring after one old batch partition was deleted.
    for file in tmp_path.glob(
        f"alerts_enriched/alert_date={MONDAY}/batch_id=1/*.parquet"
    ):
        file.unlink()
    assert read_enriched_rows() == expected
    job.enriched.compact(MONDAY + DAY)
    job.submit(2, batch_df, *lookups)
    assert read_enriched_rows() == expected
    assert (list_batch_partitions(MONDAY), list_batch_partitions(MONDAY + DAY)) == (
        ["batch_id=-1"],
        ["batch_id=1", "batch_id=2"],
    )
    assert values(
        job.daily_volume.read([MONDAY]), "alert_count", "first_batch", "last_batch"
    ) == [(4, 1, 2)]


def test_point_in_time_scorecard_excludes_data_received_after_midnight(spark):
    midnight = datetime(2025, 3, 4)
    after_midnight = midnight + timedelta(microseconds=1)
    alerts = [
        make_alert(received_at=midnight),
        make_alert(
            alert_id="late", received_at=after_midnight, time_to_triage_minutes=200.0
        ),
    ]
    out_of_period = [
        make_alert(alert_id="other", alert_timestamp=NOON + days * DAY)
        for days in (-90, 1)
    ]
    revisions_df = make_df(
        spark,
        "alert_revisions",
        [make_alert(revision_id=1, false_positive=True, received_at=after_midnight)],
    )
    history_df = build_version_history(
        make_df(spark, "alerts", alerts + out_of_period), revisions_df
    )
    scorecard_df = (
        compute_scorecard_as_of(history_df, [MONDAY + DAY] * 2)
        .drop("report_date")
        .orderBy("known")
    )
    assert values(scorecard_df, *scorecard_df.columns) == [
        ("now", 2, 50.0, 105.0, 50.0),
        ("then", 1, 0.0, 10.0, 0.0),
    ]


def test_alerts_as_of_returns_highest_revision_received(spark):
    arrival_days = {7: 1, 2**40: 2, 9: 3}
    revisions = [
        make_alert(revision_id=revision_id, received_at=NOON + days * DAY)
        for revision_id, days in arrival_days.items()
    ]
    history_df = build_version_history(
        make_df(spark, "alerts", [make_alert()] * 2),
        make_df(spark, "alert_revisions", revisions * 2),
    )
    revision_ids_by_day = [
        values(get_alerts_as_of(history_df, NOON + days * DAY), "revision_id")
        for days in range(4)
    ]
    assert revision_ids_by_day == [[], [7], [2**40], [2**40]]
    assert values(get_alerts_as_of(history_df, NOON + DAY / 2), "revision_id") == [
        None,
        None,
    ]


def test_inventory_join_is_point_in_time_and_snapshot_loads_are_idempotent(
    spark, tmp_path, stop_at
):
    history = InventoryHistory(spark, str(tmp_path))

    def submit_snapshot(days, *regions):
        assets = [{"asset_id": "web-1", "region": region} for region in regions]
        history.submit(make_df(spark, "assets", assets), NOON + days * DAY)

    submit_snapshot(0, "NA")
    stop_at(publication, "touch", lambda: submit_snapshot(1, None))
    for days, *regions in [(1, None), (1, None), (2,), (3, "EMEA"), (4, "EMEA")]:
        submit_snapshot(days, *regions)
    with pytest.raises(ValueError, match="later"):
        submit_snapshot(2.5, "APAC")
    alerts_df = make_df(
        spark,
        "alerts",
        [make_alert(alert_timestamp=NOON + days * DAY) for days in (-9, 1, 2, 9)],
    )
    attributed_df = history.attribute(alerts_df).orderBy("alert_timestamp")
    assert values(attributed_df, "region", "was_listed") == [
        ("NA", True),
        (None, True),
        (None, False),
        ("EMEA", True),
    ]
    assert history.versions().count() == 3


def test_quarantine_replay_loads_repaired_alerts_exactly_once(
    spark, lookups, tmp_path, stop_at
):
    job = ReplayableLoad(spark, str(tmp_path), *lookups)
    invalid_alerts = [
        make_alert(severity=" HIGH "),
        make_alert(severity="low", alert_id=None),
        make_alert(severity="HİGH"),
    ]
    job.load(make_df(spark, "alerts", [make_alert(), *invalid_alerts]))
    stop_at(publication, "touch", job.replay)
    job.replay()
    job.replay()
    assert job.publication.version() == 2
    assert values(
        job.daily_report(), "severity", "alert_count", "readmitted_count"
    ) == [("High", 2, 1)]
    assert values(job.readmitted.read(), "original_severity") == [" HIGH "]
    assert sorted(values(job.quarantine(), "dq_reasons")) == [
        ["bad_severity"],
        ["missing_id"],
    ]
    assert values(
        job.publication.read("kpi_summary", CURATED_SCHEMAS["kpi_summary"]),
        "total_alerts",
    ) == [2]


def test_expiry_preserves_kpis_even_if_interrupted_before_deleting_alerts(
    spark, tmp_path, stop_at
):
    job = RetainedAlerts(spark, str(tmp_path))
    slow_alert = make_alert(alert_timestamp=NOON + DAY, time_to_triage_minutes=130.0)
    job.load(make_df(spark, "alerts", [make_alert(), make_alert(), slow_alert]))

    def read_kpis():
        return values(
            job.monthly_kpis(), "summarised_count", "detail_count", "avg_triage_minutes"
        )

    stop_at(
        DatePartitionedTable,
        "empty_dates",
        lambda: job.expire(MONDAY + 3 * DAY, keep_days=2),
    )
    assert read_kpis() == [(2, 1, 50.0)]
    job.expire(MONDAY + 3 * DAY, keep_days=2)
    assert read_kpis() == [(2, 1, 50.0)] and values(
        job.detail.read(), "alert_date"
    ) == [MONDAY + DAY]


def test_surrogate_keys_are_stable_across_incremental_and_repeated_loads(
    spark, lookups, tmp_path
):
    star_schema = StarSchema(spark, str(tmp_path))
    star_schema.submit(1, make_df(spark, "alerts", [make_alert()]), *lookups)
    second_batch_df = make_df(
        spark,
        "alerts",
        [make_alert(asset_id=None, alert_timestamp=NOON + 2 * DAY), make_alert()],
    )
    for _ in range(2):
        star_schema.submit(2, second_batch_df, make_df(spark, "assets"), lookups[1])
    assert sorted(values(star_schema.read(), "asset_key", "region")) == [
        (1, "NA"),
        (1, "NA"),
        (2, None),
    ]
    assert sorted(
        values(star_schema.dimensions.read("dim_date", DIM_DATE), "date_key")
    ) == [20250303, 20250304, 20250305]
