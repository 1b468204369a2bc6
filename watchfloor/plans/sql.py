"""Shared SQL fragments for the DuckDB equivalents of the named queries.

The default policy is hardcoded rather than imported so that the SQL verifies it independently.
"""

from watchfloor.schemas import ALERT_SCHEMA, ANALYST_SCHEMA, ASSET_SCHEMA

SOURCE_COLUMNS = ", ".join(ALERT_SCHEMA.names)

IS_VALID = """alert_id IS NOT NULL AND alert_timestamp IS NOT NULL
    AND severity IN ('Critical', 'High', 'Medium', 'Low') AND time_to_triage_minutes >= 0"""

SLA_TARGET = """CASE severity
    WHEN 'Critical' THEN 30 WHEN 'High' THEN 120 WHEN 'Medium' THEN 480 WHEN 'Low' THEN 1440 END"""

FP_RATE = "avg(false_positive::INT) * 100"
MEAN_TRIAGE = "avg(time_to_triage_minutes)"
BREACH_RATE = "avg(sla_breached_calc::INT) * 100"
IS_HIGH_SEVERITY = "severity IN ('Critical', 'High')"


def z_scores_sql(
    counts_table: str, partition_key: str = "NULL", window_size: int = 14
) -> str:
    """Build SQL for the rolling mean, standard deviation, z-score and anomaly flag of daily ``alert_count``."""
    return f"""
    SELECT *,
        CASE WHEN count(*) OVER recent >= 5 THEN avg(alert_count) OVER recent END AS rolling_mean,
        CASE WHEN count(*) OVER recent >= 5 THEN stddev_samp(alert_count) OVER recent END AS rolling_std,
        (alert_count - rolling_mean) / nullif(rolling_std, 0) AS z_score,
        coalesce(z_score > 3 + 1e-9, false) AS is_anomaly
    FROM {counts_table}
    WINDOW recent AS (PARTITION BY {partition_key} ORDER BY alert_date ROWS {window_size - 1} PRECEDING)"""


WITH_ALERTS = f"""
WITH RECURSIVE valid AS (
    SELECT *,
        alert_timestamp::DATE AS alert_date,
        hour(alert_timestamp)::INT AS alert_hour,
        alert_hour BETWEEN 8 AND 18 AS is_business_hours,
        {SLA_TARGET} AS sla_target_minutes,
        time_to_triage_minutes > sla_target_minutes AS sla_breached_calc
    FROM alerts WHERE {IS_VALID}
), enriched AS (
    SELECT valid.*, asset_criticality, business_unit, region, shift AS analyst_shift
    FROM valid LEFT JOIN assets USING (asset_id) LEFT JOIN analysts ON assigned_analyst = analyst_id
), daily AS (
    SELECT alert_date, source_system, count(*) AS alert_count FROM valid GROUP BY ALL
), tool_days AS (
    SELECT * FROM daily WHERE source_system IS NOT NULL
), total_days AS (
    SELECT alert_date, count(*) AS alert_count FROM valid GROUP BY ALL
), tool_scores AS ({z_scores_sql("tool_days", "source_system")}
), total_scores AS ({z_scores_sql("total_days")}
)"""


def csv_records_sql(lines_table: str, columns: list[str]) -> str:
    """Build SQL that parses the given columns from each CSV record in a line archive."""
    select_list = ", ".join(
        f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
        for name in columns
    )
    return f"""
    SELECT {select_list} FROM (
        SELECT file_name, line_no, [
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
        FROM {lines_table} WHERE line_no > 1 AND line != ''
    ) JOIN (SELECT file_name, string_split(line, ',') AS header FROM {lines_table} WHERE line_no = 1) USING (file_name)"""


WITH_CSV_RECORDS = f"""
WITH csv_alerts AS (
    SELECT * REPLACE (
        try_cast(alert_timestamp AS TIMESTAMP) AS alert_timestamp,
        try_cast(time_to_triage_minutes AS DOUBLE) AS time_to_triage_minutes,
        CASE WHEN lower(false_positive) IN ('true', 't', 'yes', 'y', '1') THEN true
             WHEN lower(false_positive) IN ('false', 'f', 'no', 'n', '0') THEN false END AS false_positive
    ) FROM ({csv_records_sql("alert_csv_lines", ALERT_SCHEMA.names)})
), csv_assets AS ({csv_records_sql("asset_csv_lines", ASSET_SCHEMA.names)}
), csv_roster AS ({csv_records_sql("roster_csv_lines", ANALYST_SCHEMA.names)}
)"""

LATEST_REVISIONS = f"""
SELECT {SOURCE_COLUMNS}, revision_id FROM alert_revisions WHERE {IS_VALID}
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY revision_id DESC) = 1"""
