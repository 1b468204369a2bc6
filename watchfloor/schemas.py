"""Explicit schemas for the stored tables. Schema inference is never used.

Timestamps are ``timestamp_ntz``: source systems report wall-clock time, so dates, hours and durations
must not depend on the session time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def table(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from existing fields followed by new nullable columns."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# The ten columns that a source system reports for an alert.
ALERT_SCHEMA = table(
    alert_id=STRING,
    alert_timestamp=TIMESTAMP_NTZ,
    source_system=STRING,
    alert_type=STRING,
    severity=STRING,
    assigned_analyst=STRING,
    asset_id=STRING,
    status=STRING,
    time_to_triage_minutes=DOUBLE,
    false_positive=BOOLEAN,
)
ASSET_SCHEMA = table(
    asset_id=STRING, asset_criticality=STRING, business_unit=STRING, region=STRING
)
ANALYST_SCHEMA = table(analyst_id=STRING, shift=STRING)
CSV_LINE_SCHEMA = table(file_name=STRING, line_no=LONG, line=STRING)

# Schemas for the three raw CSV export types, keyed by directory name.
RAW_EXPORT_SCHEMAS = {
    "alerts": ALERT_SCHEMA,
    "assets": ASSET_SCHEMA,
    "roster": ANALYST_SCHEMA,
}

LANDING_SCHEMAS = {
    "alerts": table(*ALERT_SCHEMA, received_at=TIMESTAMP_NTZ),
    "assets": ASSET_SCHEMA,
    "analysts": ANALYST_SCHEMA,
    "alert_revisions": table(
        *ALERT_SCHEMA, revision_id=LONG, received_at=TIMESTAMP_NTZ
    ),
    "alert_csv_lines": CSV_LINE_SCHEMA,
    "asset_csv_lines": CSV_LINE_SCHEMA,
    "roster_csv_lines": CSV_LINE_SCHEMA,
    "spike_plan": table(
        spike_id=LONG, alert_date=DATE, source_system=STRING, n_extra=INT
    ),
}

ENRICHED_ALERT_SCHEMA = table(
    ALERT_SCHEMA["assigned_analyst"],
    ALERT_SCHEMA["asset_id"],
    *(
        field
        for field in ALERT_SCHEMA
        if field.name not in ("assigned_analyst", "asset_id")
    ),
    asset_criticality=STRING,
    business_unit=STRING,
    region=STRING,
    analyst_shift=STRING,
    alert_date=DATE,
    alert_hour=INT,
    is_business_hours=BOOLEAN,
    sla_target_minutes=INT,
    sla_breached_calc=BOOLEAN,
)
CSV_ALERT_SCHEMA = table(
    *ALERT_SCHEMA,
    file_name=STRING,
    unparsed_timestamp=STRING,
    unparsed_triage_time=STRING,
)
REVISED_ALERT_SCHEMA = table(*ALERT_SCHEMA, revision_id=LONG, alert_date=DATE)

REJECTED_ALERT_SCHEMA = table(*LANDING_SCHEMAS["alerts"], dq_reasons=ArrayType(STRING))
REJECTED_CSV_ALERT_SCHEMA = table(*CSV_ALERT_SCHEMA, dq_reasons=ArrayType(STRING))
REJECTED_REVISION_SCHEMA = table(
    *LANDING_SCHEMAS["alert_revisions"], dq_reasons=ArrayType(STRING)
)

CURATED_SCHEMAS = {
    "alerts_enriched": ENRICHED_ALERT_SCHEMA,
    "daily_volume_by_source": table(
        alert_date=DATE, source_system=STRING, alert_count=LONG
    ),
    "kpi_summary": table(
        total_alerts=LONG,
        false_positive_rate_pct=DOUBLE,
        avg_time_to_triage_minutes=DOUBLE,
        sla_breach_rate_pct=DOUBLE,
    ),
    "severity_by_source": table(
        source_system=STRING, severity=STRING, alert_count=LONG
    ),
    "analyst_performance": table(
        assigned_analyst=STRING,
        analyst_shift=STRING,
        alerts_triaged=LONG,
        avg_triage_minutes=DOUBLE,
        sla_breach_rate_pct=DOUBLE,
    ),
    "risk_by_business_unit": table(
        business_unit=STRING,
        asset_criticality=STRING,
        alert_count=LONG,
        pct_high_or_critical=DOUBLE,
    ),
}
