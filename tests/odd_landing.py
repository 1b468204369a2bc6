"""Edge-case landing tables with nulls, duplicates, hot keys, boundary values and special characters.

All data is synthetic, and the invalid values are intentional.
"""

import csv
import io
import random
from datetime import date, datetime, time, timedelta

from watchfloor.schemas import ALERT_SCHEMA, ANALYST_SCHEMA, ASSET_SCHEMA

# The start of the history, both reporting period boundaries, the two daylight-saving transitions and the cutoffs.
DAYS = [
    date(2025, 1, 5),
    date(2025, 2, 10),
    date(2025, 2, 11),
    *(date(2025, 2, 27) + timedelta(days=offset) for offset in range(16)),
    date(2025, 3, 30),
    date(2025, 4, 14),
    date(2025, 4, 28),
    *(date(2025, 5, 9) + timedelta(days=offset) for offset in range(4)),
]
STORM_DAY = date(2025, 3, 12)

TOOLS = ["SIEM", "SIEM", "SIEM", "EDR", "EDR", "siem", "EDR ", "", "Überwachung", None]
RULES = [
    'Say "hi", twice',
    "Path ..\\..\\",
    " padded ",
    "two\nlines",
    "😀",
    "ﬁ",
    "#1",
    "x" * 5000,
    "",
    None,
]
SEVERITIES = [
    *["Critical", "High", "Medium", "Low"] * 8,
    "critical",
    "Medium ",
    "",
    None,
]
ANALYSTS = [
    "ana",
    "ana",
    "ana",
    "bo",
    "cy",
    "di",
    "Ed",
    "no-shift",
    "unlisted",
    "",
    None,
]
ASSETS = [
    "hot",
    "hot",
    "hot",
    "hot",
    "db-1",
    "db-2",
    "web-1",
    "bare",
    "unlisted",
    "",
    None,
]
STATUSES = ["Open", "In Progress", "Closed", "closed", None]
MINUTES = [
    0.0,
    0.25,
    30.0,
    30.25,
    60.0,
    120.0,
    480.0,
    1440.0,
    1440.25,
    20160.0,
    45.5,
    700.75,
    -0.25,
    None,
]
TIMES = [
    time(0),
    time(1, 45),
    time(2, 15),
    time(2, 45),
    time(3),
    time(7, 59),
    time(8),
    time(18, 59),
    time(19),
]
TIMES += [time(3, 15, 0, 1), time(23, 30), time(23, 59, 59, 999999)]
DELAYS = [timedelta(hours=hours) for hours in (-3, 0, 1, 1, 1, 24, 48, 24 * 9)] + [
    timedelta(hours=48, microseconds=1)
]

INVENTORY = [
    ("hot", "Tier 1 - Critical", "Claims, Légal", "NA"),
    ("db-1", "Tier 1 - Critical", None, "EMEA"),
    ("db-2", "tier 1 - critical", "Retail", "NA"),
    ("web-1", "Tier 2 - High", "retail", None),
    ("bare", None, None, None),
    ("", "Tier 1 - Critical", "", ""),
    ("idle", "Tier 3 - Standard", "Retail", "APAC"),
]
ROSTER = [
    ("ana", "Day"),
    ("bo", "Day"),
    ("idle", "Day"),
    ("cy", "Night"),
    ("di", "Night"),
    ("Ed", "Evening"),
]
ROSTER += [("no-shift", None)]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows for every landing table, keyed by table name."""
    rng = random.Random(seed)
    alerts = [_random_alert(rng) for _ in range(900)]
    alerts += [
        _random_alert(rng, day=STORM_DAY) | {"source_system": "SIEM"}
        for _ in range(300)
    ]
    alerts += [
        row | {"received_at": row["received_at"] + timedelta(days=20)}
        for row in rng.sample(alerts, 30)
    ]
    alerts += [
        _random_alert(rng, day=STORM_DAY)
        | {"alert_id": "A7", "severity": "Low", "asset_id": "hot"}
    ] * 400
    revisions = [
        _random_alert(rng) | {"revision_id": revision_id}
        for revision_id in rng.sample(range(10**12), 150)
    ]
    spikes = [
        {
            "spike_id": spike_id,
            "alert_date": rng.choice([*DAYS, date(2025, 3, 20), None]),
            "source_system": rng.choice([*TOOLS, "New tool"]),
            "n_extra": rng.choice([1, 5, 1500, 0, -3, None]),
        }
        for spike_id in range(-2, 30)
    ]
    return {
        "alerts": rng.sample(alerts, len(alerts)),
        "assets": [
            dict(zip(ASSET_SCHEMA.names, asset, strict=True)) for asset in INVENTORY
        ],
        "analysts": [
            dict(zip(ANALYST_SCHEMA.names, analyst, strict=True)) for analyst in ROSTER
        ],
        "alert_revisions": revisions + revisions[:20],
        "spike_plan": spikes,
        **_generate_line_archives(rng),
    }


def _random_alert(rng: random.Random, day: date | None = None) -> dict:
    event_time = datetime.combine(day or rng.choice(DAYS), rng.choice(TIMES))
    return {
        "alert_id": rng.choices([f"A{rng.randrange(1500)}", "", None], [30, 1, 1])[0],
        "alert_timestamp": rng.choices([event_time, None], [30, 1])[0],
        "source_system": rng.choice(TOOLS),
        "alert_type": rng.choice(RULES),
        "severity": rng.choice(SEVERITIES),
        "assigned_analyst": rng.choice(ANALYSTS),
        "asset_id": rng.choice(ASSETS),
        "status": rng.choice(STATUSES),
        "time_to_triage_minutes": rng.choice(MINUTES),
        "false_positive": rng.choice([True, False, False, None]),
        "received_at": event_time + rng.choice(DELAYS),
    }


def _generate_line_archives(rng: random.Random) -> dict[str, list[dict]]:
    def generate_export_alerts() -> list[dict]:
        overrides = [{}] * 6 + [
            {"alert_timestamp": "2025-02-30 10:00:00"},
            {"alert_timestamp": "2025-03-09T02:30:00.5", "false_positive": "YES"},
            {"time_to_triage_minutes": "12,5", "false_positive": "maybe"},
        ]
        single_line_rules = [rule for rule in RULES if "\n" not in (rule or "")]
        return [
            _random_alert(rng)
            | {"alert_type": rng.choice(single_line_rules)}
            | rng.choice(overrides)
            for _ in range(60)
        ]

    assets = [dict(zip(ASSET_SCHEMA.names, asset, strict=True)) for asset in INVENTORY]
    analysts = [
        dict(zip(ANALYST_SCHEMA.names, row, strict=True))
        for row in [*ROSTER, ("ana", "Night"), (None, "Day")]
    ]
    malformed_lines = [
        "",
        "  ",
        "A1,2025-03-03 10:00:00",
        ",".join(ALERT_SCHEMA.names),
        ",,,,,,,,,,,surplus",
    ]
    renamed_columns = [
        name.replace("severity", "priority") for name in ALERT_SCHEMA.names
    ]
    archives = {
        "alert_csv_lines": {
            "siem/plain.csv": _to_csv_lines(
                ALERT_SCHEMA.names, generate_export_alerts()
            )
            + malformed_lines,
            "../edr [1]/100% reversed.csv": _to_csv_lines(
                ALERT_SCHEMA.names[::-1], generate_export_alerts()
            ),
            "überall/" * 40
            + "wider.csv": _to_csv_lines(
                ["sensor", *ALERT_SCHEMA.names[:-1]], generate_export_alerts()
            ),
            "av/renamed.csv": _to_csv_lines(renamed_columns, generate_export_alerts()),
            "av/header_only.csv": _to_csv_lines(ALERT_SCHEMA.names, []),
        },
        "asset_csv_lines": {
            "a.csv": _to_csv_lines(ASSET_SCHEMA.names, assets),
            "b.csv": _to_csv_lines(
                ["rack", *ASSET_SCHEMA.names],
                [assets[0], assets[1] | {"business_unit": "Retail"}],
            ),
        },
        "roster_csv_lines": {"team.csv": _to_csv_lines(ANALYST_SCHEMA.names, analysts)},
    }
    return {name: _shuffled_lines(rng, files) for name, files in archives.items()}


def _to_csv_lines(header: list[str], records: list[dict]) -> list[str]:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue().splitlines()


def _shuffled_lines(rng: random.Random, files: dict[str, list[str]]) -> list[dict]:
    rows = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return rng.sample(rows, len(rows))
