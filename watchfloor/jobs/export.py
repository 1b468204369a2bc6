"""Raw data export for downstream systems."""

from pyspark.sql import DataFrame

from watchfloor.operators.ordering import sort_by_keys
from watchfloor.schemas import ALERT_SCHEMA, ANALYST_SCHEMA, ASSET_SCHEMA
from watchfloor.sources.stores import CsvStore


def export_raw_extract(
    alerts: DataFrame, assets: DataFrame, roster: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the ``alerts``, ``assets`` and ``roster`` CSV directories, and return the stored tables.

    All alerts, valid or not, are projected to their ten source columns. They are sorted by alert timestamp
    across files, in file name order. Use ``curate_from_csv`` with ``multiline=True`` to read the export.
    """
    tables = {
        "alerts": sort_by_keys(
            alerts.select(*ALERT_SCHEMA.names), "alert_timestamp", "alert_id"
        ),
        "assets": assets.select(*ASSET_SCHEMA.names),
        "roster": roster.select(*ANALYST_SCHEMA.names),
    }
    return CsvStore(alerts.sparkSession, output_dir).write_all(tables)
