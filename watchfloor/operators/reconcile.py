"""Reconciliation checks across the stored curated tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.operators.joins import union_sources

# SQL expression for the number of alerts represented by one row of each curated table.
_ALERTS_PER_ROW = {
    "alerts_enriched": "1",
    "daily_volume_by_source": "alert_count",
    "kpi_summary": "total_alerts",
    "severity_by_source": "alert_count",
    "analyst_performance": "alerts_triaged",
    "risk_by_business_unit": "alert_count",
}


def count_stage_rows(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each pipeline stage."""
    return union_sources(
        *(
            df.select(F.lit(stage).alias("stage"), F.count("*").alias("row_count"))
            for stage, df in stages.items()
        )
    )


def reconcile_totals(curated: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and alert total of each curated table. ``alert_total`` must match across all six."""
    return union_sources(
        *(
            curated[name].selectExpr(
                f"'{name}' AS table_name",
                "count(*) AS row_count",
                f"coalesce(sum({count_sql}), 0) AS alert_total",
            )
            for name, count_sql in _ALERTS_PER_ROW.items()
        )
    )


def reconcile_dates(curated: Mapping[str, DataFrame]) -> DataFrame:
    """Compute daily control totals for the enriched alerts. ``daily_table_count`` must equal ``alert_count``."""
    enriched = curated["alerts_enriched"]
    daily_volume = curated["daily_volume_by_source"]
    control_totals = enriched.groupBy("alert_date").agg(
        F.count("*").alias("alert_count"),
        F.count_if("sla_breached_calc").alias("breached_count"),
        F.count_if("is_business_hours").alias("business_hours_count"),
        F.count("business_unit").alias("with_unit_count"),
        F.count("analyst_shift").alias("with_shift_count"),
    )
    published_totals = daily_volume.groupBy("alert_date").agg(
        F.sum("alert_count").alias("daily_table_count")
    )
    return control_totals.join(published_totals, "alert_date", "full")
