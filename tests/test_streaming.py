"""Tests for streaming jobs under failures, restarts and out-of-order data."""

from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    NOON,
    make_alert,
    make_df,
    roster,
    values,
    write_lines,
    write_table,
)
from tests.compare import assert_matches_sql
from tests.odd_landing import generate_edge_case_tables
from watchfloor.operators import joins
from watchfloor.plans.catalog import get_reference_sql
from watchfloor.plans.inputs import restore_exports
from watchfloor.plans.sql import IS_VALID
from watchfloor.sources.landing import read_landing
from watchfloor.streaming.closures import ClosureStream
from watchfloor.streaming.ingest import (
    CsvIngestStream,
    DeduplicationStream,
    EnrichmentStream,
)
from watchfloor.streaming.inputs import replay_table, watch_files, watch_table
from watchfloor.streaming.monitors import (
    DailyVolumeStream,
    ShiftKpiStream,
    VolumeAnomalyStream,
)
from watchfloor.streaming.revisions import RevisionStream
from watchfloor.streaming.storms import AssetStormStream

# Query name -> (job class, streaming source table, lookup tables).
JOBS = {
    "stream_alerts_enriched": (EnrichmentStream, "alerts", ["assets", "analysts"]),
    "stream_daily_volume": (DailyVolumeStream, "alerts", []),
    "stream_volume_anomalies": (VolumeAnomalyStream, "alerts", []),
    "stream_shift_kpis": (ShiftKpiStream, "alerts", ["analysts"]),
    "stream_drop_redeliveries": (DeduplicationStream, "alerts", []),
    "stream_asset_storms": (AssetStormStream, "alerts", []),
    "stream_revision_upsert": (RevisionStream, "alert_revisions", []),
}


def run_with_restart(job_factory, stream):
    """Fail after the second micro-batch is written but before Spark commits it, then resume with a new job."""
    job = job_factory()
    store_batch = job.store_batch

    def store_and_fail(batch_df, batch_id):
        store_batch(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped on purpose")

    job.store_batch = store_and_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.run(stream)
    return job_factory().run(stream)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds an alerts file to the input directory and runs a new job of the given type."""

    def run(job_type, alerts):
        input_dir = tmp_path / "inbox"
        write_table(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", "alerts", alerts
        )
        job = job_type(spark, str(tmp_path / "out"))
        job.run(watch_table(spark, str(input_dir), "alerts"))
        return job

    return run


@pytest.mark.parametrize("name", JOBS)
def test_stream_restarts_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, name
):
    job_type, table, lookups = JOBS[name]
    rows = generate_edge_case_tables()[table]
    for file_index in range(3):
        write_table(
            tmp_path / f"inbox/{file_index}.parquet", table, rows[file_index::3]
        )
    job_args = [
        spark,
        str(tmp_path / "out"),
        *(read_landing(spark, odd_dir, lookup) for lookup in lookups),
    ]
    result = run_with_restart(
        lambda: job_type(*job_args),
        watch_table(spark, str(tmp_path / "inbox"), table, 1),
    )
    assert_matches_sql(result, odd_dir, get_reference_sql(name))

    side_outputs = {
        EnrichmentStream: ("quarantine", f"({IS_VALID}) IS NOT TRUE"),
        RevisionStream: ("revision_quarantine", f"({IS_VALID}) IS NOT TRUE"),
        DailyVolumeStream: (
            "late_alerts",
            f"{IS_VALID} AND received_at > alert_timestamp + INTERVAL 48 HOUR",
        ),
    }
    if job_type in side_outputs:
        side_table, condition = side_outputs[job_type]
        side_output_df = spark.read.parquet(str(tmp_path / "out" / side_table)).select(
            "alert_id", "received_at"
        )
        assert_matches_sql(
            side_output_df,
            odd_dir,
            f"SELECT alert_id, received_at FROM {table} WHERE {condition}",
        )


def test_lookup_sizes_are_measured_once_across_batches(spark, tmp_path, monkeypatch):
    calls, original = [], joins.fits_broadcast
    monkeypatch.setattr(
        joins, "fits_broadcast", lambda *args: calls.append(args) or original(*args)
    )
    job = EnrichmentStream(
        spark, str(tmp_path), make_df(spark, "assets"), roster(spark, ana="Day")
    )
    for batch_id in range(2):
        job.store_batch(make_df(spark, "alerts", [make_alert()]), batch_id)
    assert len(calls) == 2 and values(job.result(), "analyst_shift") == ["Day", "Day"]


def test_csv_stream_writes_exactly_once_across_restart(spark, odd_dir, tmp_path):
    file_stream = watch_files(
        spark, restore_exports(spark, odd_dir, "alerts"), files_per_batch=2
    )
    result = run_with_restart(
        lambda: CsvIngestStream(spark, str(tmp_path)), file_stream
    )
    assert_matches_sql(result, odd_dir, get_reference_sql("stream_csv_ingest"))


def test_csv_stream_handles_empty_files_and_special_characters_in_names(
    spark, tmp_path
):
    lines = (
        "alert_id,alert_timestamp,severity,time_to_triage_minutes",
        "A1,2025-03-03 10:00:00,Low,5",
    )
    for name in ("plain.csv", "copy [1] {a,b} 100%.csv", "*.csv"):
        write_lines(tmp_path / "inbox" / name, *lines)
    write_lines(tmp_path / "inbox/empty.csv")
    result = CsvIngestStream(spark, str(tmp_path / "out")).run(
        watch_files(spark, str(tmp_path / "inbox"), 1)
    )
    assert values(result, "valid_count", "quarantined_count") == [(3, 0)]


def test_closure_stream_handles_restart_and_revisions_arriving_before_alerts(
    spark, odd_dir, tmp_path
):
    file_counts = {"alerts": 3, "alert_revisions": 2}
    for table, num_files in file_counts.items():
        for file_index in range(num_files):
            write_table(
                tmp_path / f"{table}/{file_index}.parquet",
                table,
                generate_edge_case_tables()[table][file_index::num_files],
            )
    job_factory = partial(ClosureStream, spark, str(tmp_path / "out"))
    combined_stream = job_factory().combine(
        *(watch_table(spark, str(tmp_path / table), table, 1) for table in file_counts)
    )
    assert_matches_sql(
        run_with_restart(job_factory, combined_stream),
        odd_dir,
        get_reference_sql("stream_alert_closures"),
    )


def test_stream_does_not_modify_shared_session_config(spark, deliver):
    shuffle_partitions = []

    class ConfigSpyStream(DailyVolumeStream):
        state_partitions = 2

        def writers(self, stream):
            shuffle_partitions.extend(
                session.conf.get("spark.sql.shuffle.partitions")
                for session in (spark, stream.sparkSession)
            )
            return super().writers(stream)

    deliver(ConfigSpyStream, [make_alert()])
    assert shuffle_partitions == ["8", "2"]


def test_late_alerts_retract_anomaly(deliver):
    def make_daily_alerts(daily_counts):
        timestamps = (
            NOON + timedelta(days=day)
            for day, count in enumerate(daily_counts)
            for _ in range(count)
        )
        return [make_alert(alert_timestamp=timestamp) for timestamp in timestamps]

    assert values(
        deliver(VolumeAnomalyStream, make_daily_alerts([1] * 13 + [20])).result(),
        "alert_count",
    ) == [20]
    assert (
        deliver(VolumeAnomalyStream, make_daily_alerts([20, 0] * 6)).result().isEmpty()
    )


def test_redelivery_is_deduplicated_after_restart(deliver):
    deliver(DeduplicationStream, [make_alert(status=None), make_alert(status=None)])
    job = deliver(
        DeduplicationStream,
        [
            make_alert(status=None, received_at=datetime(2026, 1, 1)),
            make_alert(status=""),
        ],
    )
    assert values(job.passed_on.read().orderBy("batch_id"), "status", "batch_id") == [
        (None, 0),
        ("", 1),
    ]


def test_alert_storm_spanning_midnight_is_detected_and_updated(deliver):
    before_midnight = datetime(2025, 3, 3, 23, 29)
    after_midnight = datetime(2025, 3, 4, 0, 14)
    assert (
        deliver(AssetStormStream, [make_alert(alert_timestamp=after_midnight)] * 4)
        .result()
        .isEmpty()
    )
    job = deliver(
        AssetStormStream, [make_alert(alert_timestamp=before_midnight, severity="Low")]
    )
    assert values(job.result(), "window_start", "alert_count") == [
        (datetime(2025, 3, 3, 23, 15), 5)
    ]
    deliver(AssetStormStream, [make_alert(alert_timestamp=NOON)])
    job = deliver(AssetStormStream, [make_alert(alert_timestamp=before_midnight)])
    assert values(job.result(), "alert_count", "high_severity_count") == [(6, 5)]
    assert sorted(values(job.notices.read(), "batch_id")) == [1, 3]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_produces_multiple_batches_regardless_of_file_count(
    spark, tmp_path, files
):
    alerts = [make_alert(received_at=NOON + timedelta(days=day)) for day in range(60)]
    for file_index in range(files):
        write_table(
            tmp_path / f"alerts.parquet/{file_index}.parquet",
            "alerts",
            alerts[file_index::files],
        )
    batch_sizes = []
    stream = replay_table(spark, str(tmp_path), "alerts")
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoints")
    ).awaitTermination()
    assert batch_sizes == [20, 20, 20]
