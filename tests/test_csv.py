"""Tests for reading CSV exports and for CSV round trips. The malformed lines and edge-case text are synthetic."""

import gzip
import itertools
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import make_alert, make_df, collect_rows, values, write_lines
from tests.compare import assert_same_rows
from watchfloor.schemas import ALERT_SCHEMA, ANALYST_SCHEMA
from watchfloor.sources.csv_exports import (
    CsvExportReader,
    read_alerts_csv,
    read_assets_csv,
    read_roster_csv,
)
from watchfloor.sources.csv_tables import read_csv, write_csv
from watchfloor.sources.line_archive import restore_files
from watchfloor.sources.scratch import materialize


def test_aligns_columns_by_per_file_header(spark, tmp_path):
    write_lines(
        tmp_path / "a.csv",
        "asset_id,region,business_unit",
        'a,NA," Claims, ""North"" "',
    )
    write_lines(
        tmp_path / "site" / "b.csv",
        '"rack","business_unit","asset_id"',
        "7,C:\\dir\\,b,surplus",
        "",
        "8",
    )
    write_lines(tmp_path / "header_only.csv", "asset_id")
    write_lines(tmp_path / "empty.csv")
    assert sorted(
        values(
            read_assets_csv(spark, str(tmp_path)), "asset_id", "business_unit", "region"
        ),
        key=str,
    ) == [
        ("a", ' Claims, "North" ', "NA"),
        ("b", "C:\\dir\\", None),
        (None, None, None),
    ]


def test_quoted_comma_in_header_does_not_shift_columns(spark, tmp_path):
    write_lines(tmp_path / "a.csv", '"owner, team",asset_id,region', "ops,web-1,NA")
    assert values(read_assets_csv(spark, str(tmp_path)), "asset_id", "region") == [
        ("web-1", "NA")
    ]


def test_reads_source_files_only_once(spark, tmp_path):
    def materialize_and_overwrite_source(df):
        materialized_df = materialize(df)
        write_lines(tmp_path / "team.csv", "shift", "spoilt")
        return materialized_df

    write_lines(tmp_path / "team.csv", "analyst_id", "ana", " ")
    reader = CsvExportReader(
        spark, str(tmp_path), stage=materialize_and_overwrite_source
    )
    assert values(reader.read(["analyst_id"]), "analyst_id") == ["ana", " "]
    assert values(reader.headers, "header") == [["analyst_id"]]


def test_every_non_empty_line_is_one_record(spark, tmp_path):
    lines = ["analyst_id,shift", "  ", "#1,Day", 'ana,"never closed', '"",', "bo,Night"]
    write_lines(tmp_path / "team.csv", "analyst_id,shift", *lines)
    analyst_ids = values(read_roster_csv(spark, str(tmp_path)), "analyst_id")
    assert sorted(analyst_ids, key=str) == ["  ", "#1", None, "ana", "analyst_id", "bo"]


def test_reads_gzipped_export_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "team.csv.gz").write_bytes(
        gzip.compress("analyst_id,shift\r\nana,Day\r\n".encode("utf-8-sig"))
    )
    assert collect_rows(read_roster_csv(spark, str(tmp_path))) == [
        {"analyst_id": "ana", "shift": "Day"}
    ]


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_header_applies_to_all_file_splits(
    spark, tmp_path, configure, broadcast_threshold
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    write_lines(
        tmp_path / "team.csv", "shift,analyst_id", *(f"Day,{i}" for i in range(2000))
    )
    assert sorted(
        map(int, values(read_roster_csv(spark, str(tmp_path)), "analyst_id"))
    ) == list(range(2000))


def test_multiline_option_reads_quoted_line_breaks(spark, tmp_path):
    write_lines(tmp_path / "siem.csv", "alert_type,alert_id", '"two', " ", 'lines",A1')
    alerts_df = read_alerts_csv(spark, str(tmp_path), multiline=True)
    assert values(alerts_df, "alert_id", "alert_type") == [("A1", "two\n \nlines")]


def test_retains_unparseable_values_for_audit(spark, tmp_path):
    write_lines(
        tmp_path / "siem.csv",
        "alert_timestamp,time_to_triage_minutes",
        "unknown,5",
        "2025-03-03 10:00:00,n/a",
    )
    alerts_df = CsvExportReader(spark, str(tmp_path)).alerts()
    assert values(alerts_df, "unparsed_timestamp", "unparsed_triage_time") == [
        ("unknown", None),
        (None, "n/a"),
    ]
    assert alerts_df.first().file_name.endswith("/siem.csv")


def test_restores_large_archived_file_in_parts_within_output_directory(spark, tmp_path):
    numbered_lines = enumerate(
        ["shift,analyst_id", *(f"Day,{i}" for i in range(2, 1001))], start=1
    )
    rows = (
        {"file_name": "../team.csv", "line_no": line_no, "line": line}
        for line_no, line in numbered_lines
    )
    lines_df = make_df(spark, "roster_csv_lines", rows)
    restore_files(
        lines_df.orderBy(F.hash("line_no")), str(tmp_path / "raw"), lines_per_file=300
    )
    assert [
        part.read_text().split()[0] for part in (tmp_path / "raw").rglob("*.txt")
    ] == ["shift,analyst_id"] * 4
    assert sorted(
        map(int, values(read_roster_csv(spark, str(tmp_path)), "analyst_id"))
    ) == list(range(2, 1001))


def test_round_trip_preserves_special_characters(spark, tmp_path):
    fragments = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
        "😀",
        "NA",
        "null",
    ]
    texts = [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in itertools.product(fragments, repeat=length)
    ]
    analysts_df = make_df(
        spark,
        "analysts",
        ({"analyst_id": text, "shift": text} for text in [None, *texts]),
    )
    write_csv(analysts_df, str(tmp_path))
    assert_same_rows(
        collect_rows(read_csv(spark, str(tmp_path), ANALYST_SCHEMA)),
        collect_rows(analysts_df),
    )


def test_round_trip_preserves_typed_values(spark, tmp_path):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
        datetime.max,
        None,
    ]
    durations = [0.1 + 0.2, 1e-300, 1e300, -0.0, None]
    rows = (
        make_alert(alert_timestamp=ts, time_to_triage_minutes=minutes)
        for ts, minutes in zip(timestamps, durations, strict=True)
    )
    alerts_df = make_df(spark, "alerts", rows).select(*ALERT_SCHEMA.names)
    write_csv(alerts_df, str(tmp_path))
    assert_same_rows(
        collect_rows(read_csv(spark, str(tmp_path), ALERT_SCHEMA)),
        collect_rows(alerts_df),
    )


def test_rejects_header_that_does_not_match_schema(spark, tmp_path):
    write_lines(tmp_path / "team.csv", "shift,analyst_id", "Day,ana")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), ANALYST_SCHEMA).collect()
