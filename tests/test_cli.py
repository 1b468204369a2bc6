"""End-to-end tests for each CLI command, using a landing directory with three alerts."""

import pytest

from tests.builders import make_alert, values, write_landing, write_table
from watchfloor.cli import main
from watchfloor.plans.catalog import QUERIES


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands '~' to tmp_path and returns a reader for the tables under that path."""
    write_landing(
        tmp_path / "landing",
        alerts=[
            make_alert(status="Open"),
            make_alert(alert_id="A2", status="Open"),
            make_alert(severity="Info"),
        ],
        analysts=[
            {"analyst_id": "ana", "shift": "Day"},
            {"analyst_id": "bo", "shift": "Day"},
        ],
        alert_revisions=[make_alert(revision_id=1)],
    )

    def run_command(line):
        main([arg.replace("~", str(tmp_path)) for arg in line.split()])
        return lambda table: spark.read.parquet(str(tmp_path / table))

    return run_command


def test_curate_and_analyse_with_custom_policy(run, tmp_path):
    (tmp_path / "policy.json").write_text('{"sla_targets": {"High": 5}}')
    run("curate ~/landing ~/curated --database cli_test --policy ~/policy.json")
    read_table = run("analyse ~/curated ~/reports --database cli_test")
    assert values(
        read_table("reports/findings"), "total_alerts", "riskiest_shift_breach_rate_pct"
    ) == [(2, 100.0)]


def test_export_curate_and_publish_through_csv(run, tmp_path):
    run("export ~/landing ~/raw")
    run("curate-csv ~/raw ~/curated --csv --multiline --roster roster/*.csv")
    run("scorecard ~/curated ~/site --csv")
    (scorecard_file,) = (tmp_path / "site/scorecard").glob("*.json")
    assert (
        '"shift_perf":[{"analyst_shift":"Day","alerts":2,"sla_breach":0.0}]'
        in scorecard_file.read_text()
    )


@pytest.mark.parametrize(
    ("line", "table", "column", "expected"),
    [
        (
            "refresh ~/landing ~/out --run-date 2025-03-04",
            "run_log",
            "quarantined_count",
            [1],
        ),
        (
            "load-batch ~/landing ~/out --batch-id 7 --since 2025-03-03",
            "daily_volume_by_source",
            "last_batch",
            [7],
        ),
        (
            "merge-revisions ~/landing ~/out --load --batch-id 1",
            "alerts/copy-1",
            "status",
            ["Closed", "Open"],
        ),
        (
            "history ~/landing ~/out --at 2025-03-04",
            "alert_versions",
            "is_current",
            [False, True, True],
        ),
        (
            "inventory-snapshot ~/landing ~/out --taken-at 2025-03-01",
            "alerts_with_inventory",
            "was_listed",
            [0, 0],
        ),
        (
            "replay-quarantine ~/landing ~/out",
            "alerts_enriched",
            "alert_id",
            ["A1", "A2"],
        ),
        (
            "expire ~/out --load ~/landing --run-date 2026-01-01",
            "published/copy-1/daily_summary",
            "alert_count",
            [2],
        ),
        (
            "load-star ~/landing ~/out --batch-id 1",
            "fact_alerts",
            "date_key",
            [20250303] * 2,
        ),
        ("rebalance ~/landing ~/out", "workload_moves", "new_analyst", ["bo"]),
        (
            "query add_alert_age ~/landing --date 2025-03-04 --output ~/out",
            "*",
            "alert_age_minutes",
            [720, 720],
        ),
        (
            "query kpi_summary ~/landing --output ~/out",
            "kpi_summary",
            "total_alerts",
            [2],
        ),
    ],
)
def test_command_writes_expected_table(run, line, table, column, expected):
    assert sorted(values(run(line)(f"out/{table}"), column)) == expected


def test_stream_requires_lookup_tables(run, tmp_path):
    write_table(tmp_path / "inbox/first.parquet", "alerts", [make_alert()])
    with pytest.raises(SystemExit, match="--landing"):
        run("stream shift-kpis ~/inbox ~/out")
    read_table = run("stream shift-kpis ~/inbox ~/out --landing ~/landing")
    assert values(
        read_table("out/published/copy-1/shift_kpis"), "analyst_shift", "alert_count"
    ) == [("Day", 1)]


def test_published_tables_can_be_analysed(run):
    run("publish ~/landing ~/curated --run-id 1 --format orc")
    read_table = run("analyse ~/curated ~/reports --published --format orc")
    assert values(read_table("reports/findings"), "total_alerts") == [2]


def test_streams_closures_from_two_input_directories(run, tmp_path):
    write_table(tmp_path / "inbox/first.parquet", "alerts", [make_alert(status="Open")])
    write_table(
        tmp_path / "changes/first.parquet",
        "alert_revisions",
        [make_alert(revision_id=7)],
    )
    assert values(
        run("stream-closures ~/inbox ~/changes ~/out")("out/closures"), "first_closing"
    ) == [7]


def test_query_applies_policy_file(run, tmp_path):
    (tmp_path / "policy.json").write_text(
        '{"detector": {"window": 2, "min_periods": 1}, "warn_above_pct": -1}'
    )
    cases = [
        ("source_volume_anomalies", "rolling_mean", 2),
        ("shift_sla_status", "sla_status", "warn"),
    ]
    for name, column, expected in cases:
        read_table = run(
            f"query {name} ~/landing --policy ~/policy.json --output ~/out"
        )
        assert values(read_table(f"out/{name}"), column) == [expected]
    with pytest.raises(SystemExit, match="takes no policy"):
        run("query check_schema ~/landing --policy ~/policy.json")


def test_lists_every_query_with_description(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys() and "None" not in descriptions.values()
