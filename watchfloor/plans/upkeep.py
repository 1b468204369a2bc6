"""Table lifecycle queries: publishing, versioning, compaction, repair and retention.

Each query simulates running its job over several days and returns results read back from the output.
"""

from datetime import date, timedelta
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.jobs.curate import RUN_SCHEMA, publish_curated
from watchfloor.jobs.incremental import (
    IncrementalLoad,
    filter_by_arrival,
    split_by_arrival,
)
from watchfloor.jobs.inventory import (
    InventoryHistory,
    count_alerts_per_version,
    get_latest_asset_records,
)
from watchfloor.jobs.replay import ReplayableLoad
from watchfloor.jobs.retention import RetainedAlerts
from watchfloor.jobs.review import review_policy
from watchfloor.jobs.revisions import publish_version_history
from watchfloor.jobs.star_schema import StarSchema
from watchfloor.operators import revisions as versions
from watchfloor.operators.joins import union_sources
from watchfloor.operators.quality import filter_valid_alerts
from watchfloor.operators.reconcile import reconcile_totals
from watchfloor.plans import inputs, kpis
from watchfloor.plans.loads import CURATED_CATALOG_LOAD_SQL
from watchfloor.plans.sql import (
    BREACH_RATE,
    FP_RATE,
    IS_HIGH_SEVERITY,
    IS_VALID,
    MEAN_TRIAGE,
    SLA_TARGET,
    SOURCE_COLUMNS,
    WITH_ALERTS,
    csv_records_sql,
    z_scores_sql,
)
from watchfloor.policy import DEFAULT_POLICY, Policy
from watchfloor.schemas import ASSET_SCHEMA
from watchfloor.sources.landing import read_inputs, read_landing
from watchfloor.sources.line_archive import parse_archived_records
from watchfloor.sources.publication import AtomicTableSet
from watchfloor.sources.scratch import checkpoint, new_scratch_path
from watchfloor.sources.stores import ParquetStore

# Alerts received before this date go into the first load; the rest go into the second.
SECOND_LOAD = date(2025, 5, 1)
OPEN_DAYS = 7
RESTATED_WEEKS = 18
SNAPSHOT_DATE = date(2025, 3, 10)
EXPIRY_RUNS = (date(2025, 5, 1), date(2025, 5, 12), date(2025, 5, 12))


def atomic_curated_publish(
    spark: SparkSession,
    data_dir: str,
    second_load: date = SECOND_LOAD,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the curated tables, abort one refresh and commit another, reporting the visible totals after each."""
    alerts, assets, roster = read_inputs(spark, data_dir)
    table_set = AtomicTableSet(spark, new_scratch_path(spark, "published"))

    def snapshot_visible_totals(attempt: int) -> DataFrame:
        store = table_set.current()
        visible_attempt = (
            store.read("run", RUN_SCHEMA).scalar().cast("int").alias("visible_attempt")
        )
        output_columns = [
            F.lit(attempt).alias("attempt"),
            "table_name",
            visible_attempt,
            "row_count",
            "alert_total",
        ]
        return checkpoint(
            reconcile_totals(store.read_curated()).select(*output_columns)
        )

    publish_curated(
        filter_by_arrival(alerts, None, second_load),
        assets,
        roster,
        table_set,
        1,
        policy,
    )
    initial_totals = snapshot_visible_totals(1)
    table_set.draft().write_all(
        {
            "kpi_summary": kpis.kpi_summary(spark, data_dir, policy),
            "daily_volume_by_source": kpis.daily_volume_by_source(
                spark, data_dir, policy
            ),
        }
    )
    totals_after_abort = snapshot_visible_totals(2)
    publish_curated(alerts, assets, roster, table_set, 3, policy)
    return union_sources(initial_totals, totals_after_abort, snapshot_visible_totals(3))


ATOMIC_CURATED_PUBLISH_SQL = f"""
SELECT unnest([1, 2]) AS attempt, table_name, 1 AS visible_attempt, row_count, alert_total
FROM (WITH alerts AS (FROM main.alerts WHERE received_at < '{SECOND_LOAD}') FROM ({CURATED_CATALOG_LOAD_SQL}))
UNION ALL SELECT 3, table_name, 3, row_count, alert_total FROM ({CURATED_CATALOG_LOAD_SQL})"""


def alert_version_history(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return every valid delivery and revision of each alert with its validity interval."""
    alerts, revisions = (
        read_landing(spark, data_dir, name) for name in ("alerts", "alert_revisions")
    )
    return publish_version_history(
        alerts,
        revisions,
        ParquetStore(spark, new_scratch_path(spark, "history")),
        policy,
    )


ALERT_VERSION_HISTORY_SQL = f"""
WITH revisions AS (
    SELECT DISTINCT {SOURCE_COLUMNS}, revision_id, received_at AS valid_from FROM alert_revisions WHERE {IS_VALID}
), versions AS (
    SELECT *, (
        SELECT min(valid_from) FROM revisions
        WHERE alert_id = version.alert_id AND (version.revision_id IS NULL OR revision_id > version.revision_id)
    ) AS outdated
    FROM (FROM revisions UNION ALL SELECT {SOURCE_COLUMNS}, NULL, received_at FROM alerts WHERE {IS_VALID}) AS version
)
SELECT * EXCLUDE outdated, if(outdated < valid_from, valid_from, outdated) AS valid_to, outdated IS NULL AS is_current
FROM versions"""


def scorecard_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: date = inputs.AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare each past week's point-in-time scorecard KPIs with the current values for the same period."""
    revisions = filter_valid_alerts(
        read_landing(spark, data_dir, "alert_revisions"), policy.quality_rules
    )
    history = versions.build_version_history(
        inputs.valid(spark, data_dir, policy), revisions
    )
    return versions.compute_scorecard_as_of(
        history,
        [as_of - timedelta(weeks=week) for week in range(RESTATED_WEEKS)],
        policy,
    )


SCORECARD_AS_OF_SQL = f"""
SELECT report_date, known, count(*) AS alert_count, {FP_RATE} AS false_positive_rate_pct,
    {MEAN_TRIAGE} AS avg_triage_minutes, {BREACH_RATE} AS sla_breach_rate_pct
FROM (SELECT *, time_to_triage_minutes > {SLA_TARGET} AS sla_breached_calc FROM ({ALERT_VERSION_HISTORY_SQL})),
    (SELECT DATE '{inputs.AS_OF}' - 7 * range::INT AS report_date FROM range({RESTATED_WEEKS})),
    (SELECT unnest(['then', 'now']) AS known)
WHERE report_date - alert_timestamp::DATE BETWEEN 1 AND 90
    AND if(known = 'now', is_current, valid_from <= report_date AND (valid_to IS NULL OR valid_to > report_date))
GROUP BY 1, 2"""


def compact_alert_batches(
    spark: SparkSession,
    data_dir: str,
    run_date: date = SECOND_LOAD,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load daily batches, compact closed date partitions, resume loading and report storage statistics per date."""
    alerts, assets, roster = read_inputs(spark, data_dir)
    job = IncrementalLoad(spark, new_scratch_path(spark, "compacted"), policy)
    first_open_date = run_date - timedelta(OPEN_DAYS)
    job.add_daily_batches(filter_by_arrival(alerts, None, run_date), assets, roster)
    job.enriched.compact(first_open_date)
    # Replay the last pre-compaction batch to simulate a restart.
    job.add_daily_batches(
        filter_by_arrival(alerts, run_date - timedelta(days=1), None), assets, roster
    )
    return job.storage_report(first_open_date)


COMPACT_ALERT_BATCHES_SQL = f"""{WITH_ALERTS}
SELECT alert_date, is_closed, count(DISTINCT batch)::INT AS batch_count,
    count(DISTINCT if(is_closed, greatest(batch, DATE '{SECOND_LOAD}' - 1), batch))::INT AS folder_count,
    count(*) AS alert_count, count(*) FILTER (false_positive) AS false_positive_count,
    sum(time_to_triage_minutes) AS total_triage_minutes
FROM (SELECT *, received_at::DATE AS batch, alert_date < DATE '{SECOND_LOAD}' - 7 AS is_closed FROM valid)
GROUP BY 1, 2"""


def inventory_history_load(
    spark: SparkSession,
    data_dir: str,
    exported_on: date = SNAPSHOT_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build an SCD Type 2 history from the inventory and its later CSV export, and count alerts per asset version."""
    history = InventoryHistory(spark, new_scratch_path(spark, "inventory"), policy)
    history.submit(read_landing(spark, data_dir, "assets"), date.min)
    exported_assets = parse_archived_records(
        read_landing(spark, data_dir, "asset_csv_lines"), ASSET_SCHEMA.names
    )
    history.submit(get_latest_asset_records(exported_assets), exported_on)
    return count_alerts_per_version(
        history.versions(), history.attribute(read_landing(spark, data_dir, "alerts"))
    )


INVENTORY_HISTORY_LOAD_SQL = f"""{WITH_ALERTS}, exported AS (
    {csv_records_sql("asset_csv_lines", ASSET_SCHEMA.names)}
    QUALIFY asset_id IS NOT NULL AND row_number() OVER (PARTITION BY asset_id ORDER BY file_name DESC, line_no DESC) = 1
), versions AS (
    SELECT *, NULL::TIMESTAMP AS valid_from, NULL::TIMESTAMP AS valid_to FROM (FROM assets INTERSECT FROM exported)
    UNION ALL SELECT *, NULL, TIMESTAMP '{SNAPSHOT_DATE}' FROM (FROM assets EXCEPT FROM exported)
    UNION ALL SELECT *, TIMESTAMP '{SNAPSHOT_DATE}', NULL FROM (FROM exported EXCEPT FROM assets)
)
SELECT *, (
    SELECT count(*) FROM valid WHERE asset_id = versions.asset_id
        AND coalesce(alert_timestamp >= valid_from, true) AND coalesce(alert_timestamp < valid_to, true)
) AS alert_count
FROM versions"""


def quarantine_replay(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Load alerts and reprocess those quarantined only for severity casing or whitespace.

    Return total and recovered alert counts by date, source system and severity.
    """
    alerts, assets, roster = read_inputs(spark, data_dir)
    job = ReplayableLoad(
        spark, new_scratch_path(spark, "replayed"), assets, roster, policy
    )
    job.load(alerts)
    job.replay()
    return job.daily_report()


QUARANTINE_REPLAY_SQL = f"""
SELECT alert_timestamp::DATE AS alert_date, source_system, severity, count(*) AS alert_count,
    count(*) FILTER (severity != spelling) AS readmitted_count,
    count(*) FILTER (time_to_triage_minutes > {SLA_TARGET}) AS breached_count
FROM (SELECT * RENAME (severity AS spelling) FROM alerts)
JOIN (SELECT unnest(['Critical', 'High', 'Medium', 'Low']) AS severity) ON lower(trim(spelling, ' ')) = lower(severity)
WHERE {IS_VALID} GROUP BY 1, 2, 3"""


def alert_retention_rollup(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Roll up alerts older than the reporting period by day, and return monthly KPIs over summary and detail rows."""
    retained_alerts = RetainedAlerts(spark, new_scratch_path(spark, "retained"), policy)
    retained_alerts.load(read_landing(spark, data_dir, "alerts"))
    for run_date in EXPIRY_RUNS:
        retained_alerts.expire(run_date, policy.period_days)
    return retained_alerts.monthly_kpis()


ALERT_RETENTION_ROLLUP_SQL = f"""{WITH_ALERTS}
SELECT date_trunc('month', alert_date)::DATE AS month_start, source_system,
    count(*) FILTER (alert_date < DATE '{EXPIRY_RUNS[-1]}' - 90) AS summarised_count,
    count(*) - summarised_count AS detail_count, {FP_RATE} AS false_positive_rate_pct,
    {MEAN_TRIAGE} AS avg_triage_minutes, {BREACH_RATE} AS sla_breach_rate_pct
FROM valid GROUP BY 1, 2"""


def report_star_schema(
    spark: SparkSession,
    data_dir: str,
    second_load: date = SECOND_LOAD,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load alerts into a star schema in two batches and return the fact table joined to its dimensions."""
    alerts, assets, roster = read_inputs(spark, data_dir)
    star_schema = StarSchema(spark, new_scratch_path(spark, "star"), policy)
    for batch_id, batch in split_by_arrival(alerts, [second_load]).items():
        star_schema.submit(batch_id, batch, assets, roster)
    return star_schema.read()


def _member_keys_sql(natural_key: str, union_sql: str = "") -> str:
    """Build SQL that assigns surrogate keys to dimension members, ordered by first load and then by natural key."""
    return f"""(
    SELECT [{natural_key}] AS member, row_number() OVER (ORDER BY min(is_late), {natural_key.replace(",", " NULLS FIRST,")}
        NULLS FIRST) AS key
    FROM (SELECT {natural_key}, received_at >= '{SECOND_LOAD}' AS is_late FROM valid {union_sql}) GROUP BY {natural_key})"""


REPORT_STAR_SCHEMA_SQL = f"""{WITH_ALERTS}
SELECT strftime(alert_date, '%Y%m%d')::INT AS date_key, asset.key AS asset_key, analyst.key AS analyst_key,
    rule.key AS rule_key, {SOURCE_COLUMNS}, asset_criticality, business_unit, region, analyst_shift
FROM enriched
JOIN {_member_keys_sql("asset_id", "UNION ALL SELECT asset_id, false FROM assets")} AS asset
    ON asset.member IS NOT DISTINCT FROM [asset_id]
JOIN {_member_keys_sql("assigned_analyst", "UNION ALL SELECT analyst_id, false FROM analysts")} AS analyst
    ON analyst.member IS NOT DISTINCT FROM [assigned_analyst]
JOIN {_member_keys_sql("source_system, alert_type")} AS rule
    ON rule.member IS NOT DISTINCT FROM [source_system, alert_type]"""


def review_under_policy(
    spark: SparkSession, data_dir: str, policy: Policy | None = None
) -> DataFrame:
    """Compare rejections, SLA breaches, anomalies and shift warnings under a custom policy and the default.

    Falls back to the bundled example policy if none is given.
    """
    custom_policy = policy or Policy.from_json(
        files(__package__).joinpath("example_policy.json").read_text(encoding="utf-8")
    )
    alerts, _, roster = read_inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "review")
    reviews = {
        name: review_policy(
            alerts,
            roster,
            ParquetStore(spark, f"{output_dir}/{name}"),
            candidate_policy,
        )
        for name, candidate_policy in {
            "default": DEFAULT_POLICY,
            "custom": custom_policy,
        }.items()
    }
    return union_sources(
        *(
            review.select(F.lit(name).alias("policy"), "*")
            for name, review in reviews.items()
        )
    )


def _review_sql(
    name: str,
    rule_sql: str,
    sla_target_sql: str,
    window: int,
    z_threshold: float,
    warn_above_pct: int,
) -> str:
    return f"""(
    WITH valid AS (
        SELECT *, time_to_triage_minutes > {sla_target_sql} AS sla_breached_calc FROM alerts WHERE {IS_VALID} AND {rule_sql}
    ), days AS (
        SELECT alert_timestamp::DATE AS alert_date, source_system, count(*) AS alert_count
        FROM valid WHERE source_system IS NOT NULL GROUP BY ALL
    ), warned AS (
        SELECT shift FROM valid JOIN analysts ON assigned_analyst = analyst_id
        WHERE shift IS NOT NULL GROUP BY 1 HAVING round({BREACH_RATE}, 1) > {warn_above_pct}
    ), spikes AS (
        FROM ({z_scores_sql("days", "source_system", window)}) WHERE z_score > {z_threshold} + 1e-9
    )
    SELECT '{name}' AS policy, count(*) AS valid_count, (SELECT count(*) FROM alerts) - count(*) AS quarantined_count,
        count(*) FILTER (sla_breached_calc) AS breached_count, (SELECT count(*) FROM spikes) AS anomaly_count,
        (SELECT coalesce(list(shift ORDER BY shift), []) FROM warned) AS warn_shifts
    FROM valid)"""


REVIEW_UNDER_POLICY_SQL = f"""{_review_sql("default", "true", SLA_TARGET, 14, 3, 44)}
UNION ALL {_review_sql("custom", "asset_id IS NOT NULL", f"{SLA_TARGET} * if({IS_HIGH_SEVERITY}, 2, 1)", 28, 2.5, 25)}"""
