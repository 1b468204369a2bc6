"""Parse and restore raw exports, archived in the landing zone as one ``file_name, line_no, line`` row per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.concurrency import repartition_by_keys
from watchfloor.functions.parsing import split_csv_line
from watchfloor.operators.joins import lookup_join

LINES_PER_FILE = 1_000_000

# Archived file names are untrusted input, so the directory name uses a sanitized suffix of the name plus a hash.
_FOLDER_NAME = "concat(regexp_replace(right(file_name, 80), '[^A-Za-z0-9.-]', '_'), '-', hex(xxhash64(file_name)))"


def parse_archived_headers(lines: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``header`` (the first line split on commas) of each archived file."""
    return lines.filter("line_no = 1").selectExpr(
        "file_name", "split(line, ',') AS header"
    )


def extract_fields_by_header(
    records: DataFrame, headers: DataFrame, join_key: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from each record's ``fields`` using its file's ``header``. Empty or missing fields are null."""
    field_indices = F.transform(
        F.lit(list(columns)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    with_indices = lookup_join(
        records,
        headers.withColumn("places", field_indices).drop("header"),
        [join_key],
        "inner",
    )
    column_exprs = [
        f"nullif(get(fields, places[{index}]), '') AS `{name}`"
        for index, name in enumerate(columns)
    ]
    return with_indices.selectExpr("*", *column_exprs)


def parse_archived_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse archived records into ``file_name``, ``line_no`` and ``columns`` without restoring the files."""
    parsed_lines = lines.filter("line != ''").withColumn(
        "fields", split_csv_line(F.col("line"))
    )
    headers = parsed_lines.filter("line_no = 1").selectExpr(
        "file_name", "fields AS header"
    )
    records = extract_fields_by_header(
        parsed_lines.filter("line_no > 1"), headers, "file_name", columns
    )
    return records.select("file_name", "line_no", *columns)


def get_archived_file_names(lines: DataFrame) -> DataFrame:
    """Return each archived ``file_name`` with the ``export`` directory name that ``restore_files`` uses for it."""
    return lines.filter("line_no = 1").selectExpr(
        "file_name", f"{_FOLDER_NAME} AS export"
    )


def add_original_file_name(files: DataFrame, archived_names: DataFrame) -> DataFrame:
    """Add the original ``file_name`` from the ``get_archived_file_names`` lookup, falling back to ``path``."""
    with_export = files.withColumn(
        "export", F.regexp_extract("path", "/export=([^/]+)-[0-9]+/", 1)
    )
    return with_export.join(archived_names, "export", "left").select(
        *files.columns, F.expr("nvl(file_name, path) AS file_name")
    )


def restore_files(
    lines: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Restore archived exports as files in a new directory for reprocessing.

    Large exports are split into several files, each repeating the header, to spread the write across tasks.
    """
    lines_with_part = lines.selectExpr(
        "*", f"(line_no - 1) div {lines_per_file:d} AS part"
    )
    continuation_parts = (
        lines_with_part.filter(f"line_no > {lines_per_file:d}")
        .select("file_name", "part")
        .distinct()
    )
    repeated_headers = lines.filter("line_no = 1").join(continuation_parts, "file_name")
    (
        repartition_by_keys(
            lines_with_part.unionByName(repeated_headers), "file_name", "part"
        )
        .withColumn("export", F.expr(f"concat({_FOLDER_NAME}, '-', part)"))
        .sortWithinPartitions("export", "line_no")
        .select("export", "line")
        .write.partitionBy("export")
        .text(folder)
    )
