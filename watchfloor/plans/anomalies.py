"""Anomaly detection, drilldown and backtesting queries over daily volumes of valid alerts.

A day is a spike if its count is more than 3 sample standard deviations above the mean of the last 14
days with alerts, including the current day.
"""

from pyspark.sql import DataFrame, SparkSession

from watchfloor.operators import anomalies, backtest, bursts, seasonal
from watchfloor.plans import inputs
from watchfloor.plans.sql import SOURCE_COLUMNS, WITH_ALERTS, z_scores_sql
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.sources.landing import read_landing

_BURSTS = "SELECT * FROM spike_plan WHERE alert_date IS NOT NULL AND source_system IS NOT NULL AND n_extra > 0"


def source_volume_anomalies(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return daily counts per known source with rolling baseline, z-score and anomaly flag, sorted by source and date."""
    scored = anomalies.source_volume_anomalies(
        inputs.load_daily_counts(spark, data_dir, policy), policy.detector
    )
    return scored.orderBy("source_system", "alert_date")


SOURCE_VOLUME_ANOMALIES_SQL = f"{WITH_ALERTS} SELECT * FROM tool_scores"


def detected_anomalies(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Detect daily volume spikes per source system."""
    scored = anomalies.source_volume_anomalies(
        inputs.load_daily_counts(spark, data_dir, policy), policy.detector
    )
    return anomalies.select_anomalies(scored)


DETECTED_ANOMALIES_SQL = f"""{WITH_ALERTS}
SELECT alert_date, source_system, alert_count, rolling_mean, z_score FROM tool_scores WHERE is_anomaly"""


def total_volume_anomalies(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Detect spikes in the total daily volume across all source systems."""
    return anomalies.detect_total_volume_anomalies(
        inputs.load_daily_counts(spark, data_dir, policy), policy.detector
    )


TOTAL_VOLUME_ANOMALIES_SQL = f"{WITH_ALERTS} SELECT alert_date, alert_count AS count FROM total_scores WHERE is_anomaly"


def asset_volume_anomalies(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Detect daily volume spikes per asset, including assets missing from the inventory."""
    return anomalies.asset_volume_anomalies(
        inputs.load_alerts_with_sla(spark, data_dir, policy), policy.detector
    )


ASSET_VOLUME_ANOMALIES_SQL = f"""{WITH_ALERTS}, asset_days AS (
    SELECT asset_id, alert_date, count(*) AS alert_count FROM valid WHERE asset_id IS NOT NULL GROUP BY ALL
)
SELECT asset_id, alert_date, alert_count, rolling_mean, z_score
FROM ({z_scores_sql("asset_days", "asset_id")}) WHERE is_anomaly"""


def anomaly_drilldown(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the top three alert types by count for each source volume spike."""
    spikes = detected_anomalies(spark, data_dir, policy)
    return anomalies.anomaly_drilldown(
        inputs.load_alerts_with_sla(spark, data_dir, policy), spikes
    )


ANOMALY_DRILLDOWN_SQL = f"""{WITH_ALERTS}
SELECT alert_date, source_system,
    row_number() OVER (spike ORDER BY count(*) DESC, alert_type NULLS LAST)::INT AS position,
    alert_type, count(*) AS alert_count, 100 * count(*) / sum(count(*)) OVER spike AS share_pct,
    count(DISTINCT asset_id) AS asset_count
FROM valid SEMI JOIN (SELECT * FROM tool_scores WHERE is_anomaly) USING (alert_date, source_system)
GROUP BY alert_date, source_system, alert_type
WINDOW spike AS (PARTITION BY alert_date, source_system)
QUALIFY position <= 3"""


def source_volume_drops(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check every source and calendar day for volume drops or zero volume, which the spike detector misses."""
    return anomalies.detect_source_volume_drops(
        inputs.load_daily_counts(spark, data_dir, policy), policy.detector
    )


SOURCE_VOLUME_DROPS_SQL = f"""{WITH_ALERTS}, calendar AS (
    SELECT source_system,
        unnest(range(min(alert_date), (SELECT max(alert_date) + 1 FROM daily), INTERVAL 1 DAY))::DATE AS alert_date
    FROM tool_days GROUP BY 1
), filled AS (
    SELECT source_system, alert_date, coalesce(alert_count, 0) AS alert_count
    FROM calendar LEFT JOIN tool_days USING (source_system, alert_date)
)
SELECT *,
    CASE WHEN count(*) OVER earlier >= 5 THEN avg(alert_count) OVER earlier END AS baseline_mean,
    CASE WHEN count(*) OVER earlier >= 5 THEN stddev_samp(alert_count) OVER earlier END AS baseline_std,
    coalesce(alert_count < baseline_mean - 3 * baseline_std - 1e-9, false) AS is_drop,
    alert_count = 0 AS is_silent
FROM filled
WINDOW earlier AS (PARTITION BY source_system ORDER BY alert_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)"""


def unmask_volume_anomalies(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Detect spikes per source system, iteratively excluding them from the baseline to reveal masked spikes."""
    return anomalies.detect_anomalies_iteratively(
        inputs.load_daily_counts(spark, data_dir, policy), policy.detector
    )


def seasonal_esd_anomalies(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Detect spikes per source using Seasonal Hybrid ESD, which handles weekly seasonality and multiple outliers."""
    return seasonal.detect_seasonal_esd_anomalies(
        inputs.load_daily_counts(spark, data_dir, policy)
    )


def hourly_volume_spikes(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Detect hourly volume spikes per source system, relative to the same hour of the preceding 14 days."""
    return bursts.detect_hourly_volume_spikes(
        inputs.load_alerts_with_sla(spark, data_dir, policy)
    )


def _bursts_sql(partition_keys: str, z_threshold: int) -> str:
    """Build SQL that detects bursts in the ``filled`` table, which has an ``amount`` for every date of every series."""
    baselines = ", ".join(f"""CASE WHEN count(*) OVER {window} > 0 THEN {{
            'z_score': (amount - avg(amount) OVER {window})
                / greatest(stddev_samp(amount) OVER {window}, sqrt(avg(amount) OVER {window} + 1)),
            'mean': avg(amount) OVER {window}
        }} END""" for window in ("days", "weeks"))
    return f"""
    SELECT * EXCLUDE nearer, nearer.mean AS baseline_mean, nearer.z_score FROM (
        SELECT *, least({baselines}) AS nearer FROM filled
        WINDOW days AS (PARTITION BY {partition_keys} ORDER BY alert_date ROWS 14 PRECEDING EXCLUDE CURRENT ROW),
            weeks AS (PARTITION BY {partition_keys}, isodow(alert_date) ORDER BY alert_date
                ROWS 4 PRECEDING EXCLUDE CURRENT ROW)
        QUALIFY count(*) OVER days >= 5
    ) WHERE nearer.z_score > {z_threshold} + 1e-9"""


HOURLY_VOLUME_SPIKES_SQL = f"""{WITH_ALERTS}, clock AS (
    SELECT source_system, unnest(range(min(alert_date), max(alert_date) + 1, INTERVAL 1 HOUR)) AS start
    FROM tool_days GROUP BY 1
), filled AS (
    SELECT source_system, alert_date, alert_hour, count(alert_id) AS amount
    FROM (SELECT source_system, start::DATE AS alert_date, hour(start)::INT AS alert_hour FROM clock)
    LEFT JOIN valid USING (source_system, alert_date, alert_hour) GROUP BY ALL
)
SELECT * RENAME (amount AS alert_count) FROM ({_bursts_sql("source_system, alert_hour", 5)})"""


def rule_outbreaks(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Detect days on which a rule fired on an unusually high number of assets for the first time."""
    return bursts.detect_rule_outbreaks(
        inputs.load_alerts_with_sla(spark, data_dir, policy), policy.detector
    )


RULE_OUTBREAKS_SQL = f"""{WITH_ALERTS}, first_hits AS (
    SELECT * FROM valid WHERE source_system IS NOT NULL AND alert_type IS NOT NULL AND asset_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_system, alert_type, asset_id ORDER BY alert_timestamp) = 1
), calendar AS (
    SELECT source_system, alert_type,
        unnest(range(min(alert_date), max(alert_date) + 1, INTERVAL 1 DAY))::DATE AS alert_date
    FROM first_hits GROUP BY 1, 2
), filled AS (
    SELECT source_system, alert_type, alert_date, count(asset_id) AS amount
    FROM calendar LEFT JOIN first_hits USING (source_system, alert_type, alert_date) GROUP BY ALL
)
SELECT * RENAME (amount AS new_assets) FROM ({_bursts_sql("source_system, alert_type", 3)})"""


def inject_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerts, valid or not, plus synthetic alerts from the spike plan flagged as injected."""
    return backtest.inject_spikes(
        read_landing(spark, data_dir, "alerts"),
        read_landing(spark, data_dir, "spike_plan"),
    )


INJECT_SPIKES_SQL = f"""
SELECT {SOURCE_COLUMNS}, false AS is_injected FROM alerts
UNION ALL BY NAME
SELECT concat('INJ-', spike_id, '-', i) AS alert_id, alert_date + to_minutes(i % 1440) AS alert_timestamp,
    source_system, 'Low' AS severity, 1::DOUBLE AS time_to_triage_minutes, true AS is_injected
FROM (SELECT *, unnest(generate_series(1, n_extra)) AS i FROM ({_BURSTS}))"""


def detector_backtest(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report which synthetic spikes from the spike plan are detected when added to the actual volumes."""
    spike_plan = read_landing(spark, data_dir, "spike_plan")
    return backtest.backtest_detector(
        inputs.load_daily_counts(spark, data_dir, policy), spike_plan, policy.detector
    )


DETECTOR_BACKTEST_SQL = f"""{WITH_ALERTS}, planned AS (
    SELECT alert_date, source_system, sum(n_extra)::BIGINT AS injected_count FROM ({_BURSTS}) GROUP BY ALL
), combined AS (
    SELECT alert_date, source_system, injected_count,
        coalesce(alert_count, 0) + coalesce(injected_count, 0) AS alert_count
    FROM tool_days FULL JOIN planned USING (alert_date, source_system)
)
SELECT alert_date, source_system, injected_count, spiked.alert_count, spiked.z_score,
    spiked.is_anomaly AS is_detected, coalesce(tool_scores.is_anomaly, false) AS was_flagged
FROM ({z_scores_sql("combined", "source_system")}) AS spiked LEFT JOIN tool_scores USING (alert_date, source_system)
WHERE injected_count IS NOT NULL"""


def detector_parameter_sweep(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count flagged days per source system for windows of 7, 14 and 28 rows and z-score thresholds from 2 to 3.5."""
    return backtest.detector_parameter_sweep(
        inputs.load_daily_counts(spark, data_dir, policy)
    )


_SCORES_BY_WINDOW = " UNION ALL ".join(
    f"SELECT *, {num_rows} AS window_rows FROM ({z_scores_sql('tool_days', 'source_system', num_rows)})"
    for num_rows in (7, 14, 28)
)

DETECTOR_PARAMETER_SWEEP_SQL = f"""{WITH_ALERTS}
SELECT source_system, window_rows, z_threshold, count(z_score) AS scored_days,
    count(*) FILTER (z_score > z_threshold + 1e-9) AS flagged_days
FROM (SELECT *, unnest([2, 2.5, 3, 3.5]::DOUBLE[]) AS z_threshold FROM ({_SCORES_BY_WINDOW})) GROUP BY ALL"""
