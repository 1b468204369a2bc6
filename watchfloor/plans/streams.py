"""Queries that replay a landing table through a streaming job in micro-batches and return the stored output.

Results are independent of row order and batch boundaries, and late-arriving rows are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession

from watchfloor.plans import inputs
from watchfloor.plans.alerts import ALERTS_ENRICHED_SQL
from watchfloor.plans.anomalies import DETECTED_ANOMALIES_SQL
from watchfloor.plans.sql import (
    BREACH_RATE,
    FP_RATE,
    IS_HIGH_SEVERITY,
    IS_VALID,
    LATEST_REVISIONS,
    MEAN_TRIAGE,
    SOURCE_COLUMNS,
    WITH_ALERTS,
    WITH_CSV_RECORDS,
)
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.sources.landing import read_inputs, read_landing
from watchfloor.sources.scratch import checkpoint, new_scratch_path
from watchfloor.streaming.closures import ClosureStream
from watchfloor.streaming.ingest import (
    CsvIngestStream,
    DeduplicationStream,
    EnrichmentStream,
)
from watchfloor.streaming.inputs import replay_files, replay_table
from watchfloor.streaming.monitors import (
    DailyVolumeStream,
    ShiftKpiStream,
    VolumeAnomalyStream,
)
from watchfloor.streaming.revisions import RevisionStream
from watchfloor.streaming.storms import AssetStormStream


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Ingest alert CSV files from a directory and count valid and quarantined records per source system."""
    file_stream = replay_files(spark, inputs.restore_exports(spark, data_dir, "alerts"))
    export_names = checkpoint(inputs.load_export_names(spark, data_dir)["alerts"])
    return CsvIngestStream(
        spark, new_scratch_path(spark, "csv_ingest"), policy, export_names
    ).run(file_stream)


STREAM_CSV_INGEST_SQL = f"""{WITH_CSV_RECORDS}
SELECT source_system, count(*) AS record_count, count(*) FILTER ({IS_VALID}) AS valid_count,
    record_count - valid_count AS quarantined_count
FROM csv_alerts GROUP BY 1"""


def stream_alerts_enriched(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Validate and enrich streaming alerts and write them to the enriched table."""
    _, assets, roster = read_inputs(spark, data_dir)
    job = EnrichmentStream(
        spark, new_scratch_path(spark, "enrichment"), assets, roster, policy
    )
    return job.run(replay_table(spark, data_dir, "alerts"))


STREAM_ALERTS_ENRICHED_SQL = ALERTS_ENRICHED_SQL


def stream_daily_volume(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Maintain daily volume per source system, with a separate count of alerts arriving over 48 hours late."""
    job = DailyVolumeStream(spark, new_scratch_path(spark, "daily_volume"), policy)
    return job.run(replay_table(spark, data_dir, "alerts"))


STREAM_DAILY_VOLUME_SQL = f"""{WITH_ALERTS}
SELECT alert_date, source_system,
    count(*) FILTER (received_at <= alert_timestamp + INTERVAL 48 HOUR) AS on_time_count,
    count(*) - on_time_count AS late_count, count(*) AS alert_count
FROM valid GROUP BY 1, 2"""


def stream_volume_anomalies(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Flag daily volume anomalies per source as alerts stream in, retracting flags invalidated by later data."""
    job = VolumeAnomalyStream(spark, new_scratch_path(spark, "spikes"), policy)
    return job.run(replay_table(spark, data_dir, "alerts"))


STREAM_VOLUME_ANOMALIES_SQL = DETECTED_ANOMALIES_SQL


def stream_shift_kpis(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Maintain live KPIs per shift and severity for the operations dashboard."""
    job = ShiftKpiStream(
        spark,
        new_scratch_path(spark, "shift_kpis"),
        read_landing(spark, data_dir, "analysts"),
        policy,
    )
    return job.run(replay_table(spark, data_dir, "alerts"))


STREAM_SHIFT_KPIS_SQL = f"""{WITH_ALERTS}
SELECT analyst_shift, severity, count(*) AS alert_count, {FP_RATE} AS false_positive_rate_pct,
    {MEAN_TRIAGE} AS avg_triage_minutes, {BREACH_RATE} AS sla_breach_rate_pct
FROM enriched GROUP BY ALL"""


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Deduplicate valid alerts, including redeliveries that arrive days later."""
    job = DeduplicationStream(spark, new_scratch_path(spark, "distinct"), policy)
    return job.run(replay_table(spark, data_dir, "alerts"))


STREAM_DROP_REDELIVERIES_SQL = (
    f"SELECT DISTINCT {SOURCE_COLUMNS} FROM alerts WHERE {IS_VALID}"
)


def stream_revision_upsert(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Upsert the latest valid revision of each alert, handling out-of-order arrivals."""
    job = RevisionStream(spark, new_scratch_path(spark, "revised"), policy)
    return job.run(replay_table(spark, data_dir, "alert_revisions"))


STREAM_REVISION_UPSERT_SQL = LATEST_REVISIONS


def stream_asset_storms(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Emit a notification for each one-hour window (15-minute slide) with at least five alerts on one asset."""
    job = AssetStormStream(spark, new_scratch_path(spark, "storms"), policy)
    return job.run(replay_table(spark, data_dir, "alerts"))


STREAM_ASSET_STORMS_SQL = f"""{WITH_ALERTS}
SELECT asset_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS alert_count, count(*) FILTER ({IS_HIGH_SEVERITY}) AS high_severity_count
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, alert_timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM valid WHERE asset_id IS NOT NULL
) GROUP BY 1, 2 HAVING count(*) >= 5"""


def stream_alert_closures(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Match the stream of unresolved alerts with the stream of revisions that close or reopen them."""
    job = ClosureStream(spark, new_scratch_path(spark, "closures"), policy)
    return job.run(
        job.combine(
            *(
                replay_table(spark, data_dir, name)
                for name in ("alerts", "alert_revisions")
            )
        )
    )


STREAM_ALERT_CLOSURES_SQL = f"""
WITH revisions AS (FROM alert_revisions WHERE {IS_VALID}), opened AS (
    SELECT alert_id, min(alert_timestamp) AS fired_at FROM alerts
    WHERE alert_id IS NOT NULL AND alert_timestamp IS NOT NULL AND severity IN ('Critical', 'High', 'Medium', 'Low')
        AND status IN ('Open', 'In Progress')
    GROUP BY 1
), closed AS (
    SELECT alert_id, min(received_at) AS closed_at FROM revisions WHERE status = 'Closed' GROUP BY 1
)
SELECT *, (epoch_us(closed_at) - epoch_us(fired_at)) // 60000000 AS minutes_to_close, alert_id IN (
    SELECT alert_id FROM revisions AS closing JOIN revisions AS later USING (alert_id)
    WHERE closing.status = 'Closed' AND later.status IN ('Open', 'In Progress')
        AND later.revision_id > closing.revision_id
) AS was_reopened
FROM opened LEFT JOIN closed USING (alert_id)"""
