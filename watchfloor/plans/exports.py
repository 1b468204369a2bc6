"""Queries on raw CSV export files restored from the landing zone's line archive."""

from pyspark.sql import DataFrame, SparkSession

from watchfloor.operators import audits
from watchfloor.operators.enrich import select_roster_shifts
from watchfloor.operators.quality import check_export_schemas
from watchfloor.plans.inputs import LINE_ARCHIVES, restore_exports
from watchfloor.plans.sql import WITH_CSV_RECORDS
from watchfloor.schemas import RAW_EXPORT_SCHEMAS
from watchfloor.sources import csv_exports
from watchfloor.sources.landing import read_landing
from watchfloor.sources.line_archive import parse_archived_headers


def read_alerts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from each source system's export as typed alerts, regardless of file layout."""
    return csv_exports.read_alerts_csv(
        spark, restore_exports(spark, data_dir, "alerts")
    )


READ_ALERTS_CSV_SQL = f"{WITH_CSV_RECORDS} SELECT * FROM csv_alerts"


def read_assets_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inventory export, adding a key count to expose duplicate IDs that would fan out alert joins."""
    assets = csv_exports.read_assets_csv(
        spark, restore_exports(spark, data_dir, "assets")
    )
    return audits.with_key_count(assets, "asset_id")


READ_ASSETS_CSV_SQL = f"""{WITH_CSV_RECORDS}
SELECT *, nullif(count(asset_id) OVER (PARTITION BY asset_id), 0) AS key_count FROM csv_assets"""


def read_roster_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the roster export using the alert column names, adding a key count to expose duplicate IDs."""
    roster = csv_exports.read_roster_csv(
        spark, restore_exports(spark, data_dir, "roster")
    )
    return audits.with_key_count(select_roster_shifts(roster), "assigned_analyst")


READ_ROSTER_CSV_SQL = f"""{WITH_CSV_RECORDS}
SELECT analyst_id AS assigned_analyst, shift AS analyst_shift,
    nullif(count(analyst_id) OVER (PARTITION BY analyst_id), 0) AS key_count
FROM csv_roster"""


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the present, missing and unexpected columns in each export file."""
    return check_export_schemas(
        {
            kind: parse_archived_headers(read_landing(spark, data_dir, table))
            for kind, table in LINE_ARCHIVES.items()
        }
    )


_HEADERS = " UNION ALL ".join(
    f"""SELECT '{kind}' AS extract_kind, file_name, string_split(line, ',') AS header,
        {RAW_EXPORT_SCHEMAS[kind].names} AS expected FROM {table} WHERE line_no = 1"""
    for kind, table in LINE_ARCHIVES.items()
)

CHECK_SCHEMA_SQL = f"""
SELECT DISTINCT extract_kind, file_name, column_name,
    CASE WHEN NOT list_contains(header, column_name) THEN 'missing'
         WHEN NOT list_contains(expected, column_name) THEN 'unexpected' ELSE 'present' END AS finding,
    list_position(header, column_name) AS header_position
FROM (SELECT *, unnest(header || expected) AS column_name FROM ({_HEADERS}))"""


def inventory_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the manual CSV export with the inventory to find missing, unlisted, duplicate or mismatched assets."""
    exported_assets = csv_exports.read_assets_csv(
        spark, restore_exports(spark, data_dir, "assets")
    )
    return audits.inventory_export_diff(
        exported_assets, read_landing(spark, data_dir, "assets")
    )


INVENTORY_EXPORT_DIFF_SQL = f"""{WITH_CSV_RECORDS}, matched AS (
    SELECT asset_id, count(*) AS record_count, list_where(['asset_criticality', 'business_unit', 'region'], [
        bool_or(csv_assets.asset_criticality IS DISTINCT FROM nullif(assets.asset_criticality, '')),
        bool_or(csv_assets.business_unit IS DISTINCT FROM nullif(assets.business_unit, '')),
        bool_or(csv_assets.region IS DISTINCT FROM nullif(assets.region, ''))
    ]) AS differing_columns
    FROM csv_assets JOIN assets USING (asset_id) GROUP BY 1
)
SELECT asset_id, if(len(differing_columns) > 0, 'differs', 'repeated') AS problem, record_count, differing_columns
FROM matched WHERE len(differing_columns) > 0 OR record_count > 1
UNION ALL SELECT asset_id, 'not_listed', count(*), [] FROM csv_assets ANTI JOIN assets USING (asset_id) GROUP BY 1
UNION ALL SELECT asset_id, 'not_exported', 0, [] FROM assets ANTI JOIN csv_assets USING (asset_id)"""
