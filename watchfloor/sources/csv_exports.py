"""Readers for CSV exports whose headers and column order vary by file."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.functions.parsing import split_csv_line
from watchfloor.operators.quality import cast_alert_types
from watchfloor.schemas import (
    ALERT_SCHEMA,
    ANALYST_SCHEMA,
    ASSET_SCHEMA,
    RAW_EXPORT_SCHEMAS,
)
from watchfloor.sources.csv_tables import RFC_4180_QUOTING
from watchfloor.sources.line_archive import (
    add_original_file_name,
    extract_fields_by_header,
)
from watchfloor.sources.scratch import materialize

_KNOWN_COLUMNS = tuple(
    name for schema in RAW_EXPORT_SCHEMAS.values() for name in schema.names
)

# Lines containing only whitespace and control characters are skipped during header detection.
_IS_BLANK = r"ascii(value) <= 32 AND value RLIKE r'\A[\x00-\x20]*\z'"


class CsvExportReader:
    """Reads the CSV files under the given paths into one DataFrame, matching columns by name.

    Fields follow RFC 4180 quoting and are never trimmed. Empty and missing fields become null, and extra
    fields are ignored. Every non-empty line after the header is one record, so large files can be split
    across tasks. A first line with no known export column is treated as an empty header.

    Files are scanned once, and the parsed fields are materialized by ``stage``. With ``multiline``, quoted
    fields may span lines, but each file is read by a single task and needs a second pass. ``archived_names``
    maps files restored from a line archive to their original names.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: str | Sequence[str],
        multiline: bool = False,
        archived_names: DataFrame | None = None,
        stage: Callable[[DataFrame], DataFrame] = materialize,
    ):
        self._spark = spark
        self._paths = [paths] if isinstance(paths, str) else list(paths)
        self._multiline = multiline
        self._archived_names = archived_names
        self._stage = stage

    @property
    def headers(self) -> DataFrame:
        """One row per file, with its ``file_name`` and ``header`` (an array of column names)."""
        return self._layouts.select("file_name", "header")

    def read(self, columns: Sequence[str]) -> DataFrame:
        """Return the requested columns of all records as strings, followed by ``file_name``.

        Fields are resolved against each file's own header, because Spark would apply one header to all files.
        """
        if self._multiline:
            records = extract_fields_by_header(
                self._spanning_records(), self._layouts, "path", columns
            )
        else:
            records = extract_fields_by_header(
                self._lines, self._layouts, "path", columns
            ).filter("place != header_place")
        return records.select(*columns, "file_name")

    def alerts(self) -> DataFrame:
        """Return typed alerts with their source file and any unparsable values, for auditing rejected records."""
        raw_alerts = self.read(ALERT_SCHEMA.names).selectExpr(
            "*",
            "alert_timestamp AS timestamp_text",
            "time_to_triage_minutes AS triage_text",
        )
        return cast_alert_types(raw_alerts).selectExpr(
            *ALERT_SCHEMA.names,
            "file_name",
            "if(alert_timestamp IS NULL, timestamp_text, NULL) AS unparsed_timestamp",
            "if(time_to_triage_minutes IS NULL, triage_text, NULL) AS unparsed_triage_time",
        )

    @cached_property
    def _lines(self) -> DataFrame:
        """The parsed ``fields`` of each line. Header candidates also store them in the sparse ``names`` column."""
        lines = self._spark.read.text(self._paths, recursiveFileLookup=True).filter(
            "value != ''"
        )
        parsed_lines = lines.withColumn(
            "fields", split_csv_line(F.col("value"))
        ).selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS place",
            f"{_IS_BLANK} AS is_blank",
            "fields",
        )
        with_names = parsed_lines.selectExpr(
            "*",
            f"if(arrays_overlap(fields, array{_KNOWN_COLUMNS}), fields, NULL) AS names",
        )
        return self._stage(with_names.drop("fields") if self._multiline else with_names)

    @cached_property
    def _layouts(self) -> DataFrame:
        first_line_expr = F.expr("min(struct(block_start, place, names)) AS first")
        first_lines = (
            self._lines.filter("NOT is_blank").groupBy("path").agg(first_line_expr)
        )
        layouts = first_lines.selectExpr(
            "path",
            "first.place AS header_place",
            "coalesce(first.names, array()) AS header",
        )
        if self._archived_names is None:
            return self._stage(layouts.withColumn("file_name", F.col("path")))
        return self._stage(add_original_file_name(layouts, self._archived_names))

    def _spanning_records(self) -> DataFrame:
        max_columns = self._layouts.selectExpr("max(size(header))").first()[0] or 1
        field_names = [f"field_{index}" for index in range(max_columns)]
        records = self._spark.read.options(**RFC_4180_QUOTING).csv(
            self._paths,
            schema=", ".join(f"{name} string" for name in field_names),
            header=True,
            multiLine=True,
            recursiveFileLookup=True,
        )
        return records.selectExpr(
            "_metadata.file_path AS path", f"array({', '.join(field_names)}) AS fields"
        )


def read_alerts_csv(
    spark: SparkSession, paths: str | Sequence[str], multiline: bool = False
) -> DataFrame:
    """Read alert exports into the ten typed source columns. Malformed values become null and their rows are kept."""
    return CsvExportReader(spark, paths, multiline).alerts().select(*ALERT_SCHEMA.names)


def read_assets_csv(
    spark: SparkSession, paths: str | Sequence[str], multiline: bool = False
) -> DataFrame:
    """Read the asset inventory. The region 'NA' is kept as a string, not parsed as null."""
    return (
        CsvExportReader(spark, paths, multiline)
        .read(ASSET_SCHEMA.names)
        .drop("file_name")
    )


def read_roster_csv(
    spark: SparkSession, paths: str | Sequence[str], multiline: bool = False
) -> DataFrame:
    """Read the analyst roster."""
    return (
        CsvExportReader(spark, paths, multiline)
        .read(ANALYST_SCHEMA.names)
        .drop("file_name")
    )
