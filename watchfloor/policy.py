"""Security operations policy configuration: data quality rules, SLA targets and anomaly detector settings."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

# Severity levels, most severe first. Matching is case- and whitespace-sensitive.
SEVERITIES = ("Critical", "High", "Medium", "Low")
HIGH_SEVERITIES = ("Critical", "High")
UNRESOLVED_STATUSES = ("Open", "In Progress")
TOP_ASSET_TIER = "Tier 1 - Critical"

# Triage SLA targets in minutes by severity, with a fallback for any other severity.
SLA_TARGET_MINUTES = {"Critical": 30, "High": 120, "Medium": 480, "Low": 1440}
FALLBACK_SLA_MINUTES = 1440

# First and last hour of the business day. Both are inclusive, so 18:59 is within business hours.
FIRST_BUSINESS_HOUR = 8
LAST_BUSINESS_HOUR = 18

# Scorecard defaults: reporting period, number of analysts listed and per-shift breach rate warning threshold.
PERIOD_DAYS = 90
TOP_ANALYSTS = 5
BREACH_WARN_THRESHOLD_PCT = 44.0

# Maps each quarantine reason to the SQL predicate that a valid row must satisfy.
QUALITY_RULES = {
    "missing_id": "alert_id IS NOT NULL",
    "missing_timestamp": "alert_timestamp IS NOT NULL",
    "bad_severity": f"severity IN {SEVERITIES}",
    "bad_triage_time": "time_to_triage_minutes >= 0",
}


@dataclass(frozen=True)
class DetectorConfig:
    """Configuration for the rolling z-score detector.

    The window counts rows, not calendar days, and includes the row being scored. Among n rows no
    z-score can exceed (n - 1) / sqrt(n), so a window of ten rows or fewer never reaches 3.
    """

    window: int = 14
    z_threshold: float = 3.0
    min_periods: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.min_periods <= self.window:
            raise ValueError(
                f"min_periods must be between 1 and window, got {self.min_periods} and {self.window}"
            )


DEFAULT_DETECTOR = DetectorConfig()


@dataclass(frozen=True)
class Policy:
    """Configuration that jobs and named queries pass to their operators."""

    quality_rules: Mapping[str, str] = field(default_factory=QUALITY_RULES.copy)
    sla_targets: Mapping[str, int] = field(default_factory=SLA_TARGET_MINUTES.copy)
    fallback_sla_minutes: int = FALLBACK_SLA_MINUTES
    first_business_hour: int = FIRST_BUSINESS_HOUR
    last_business_hour: int = LAST_BUSINESS_HOUR
    detector: DetectorConfig = DEFAULT_DETECTOR
    period_days: int = PERIOD_DAYS
    top_analysts: int = TOP_ANALYSTS
    warn_above_pct: float = BREACH_WARN_THRESHOLD_PCT

    def __post_init__(self) -> None:
        if not all(
            isinstance(minutes, int)
            for minutes in (*self.sla_targets.values(), self.fallback_sla_minutes)
        ):
            raise ValueError("SLA targets must be whole minutes")

    @classmethod
    def from_json(cls, text: str) -> Policy:
        """Build a policy from a JSON object. Unknown settings raise an error.

        Omitted values keep their defaults, including individual rules, SLA targets and detector settings.
        """
        settings = json.loads(text)
        return cls(
            quality_rules=QUALITY_RULES | settings.pop("quality_rules", {}),
            sla_targets=SLA_TARGET_MINUTES | settings.pop("sla_targets", {}),
            detector=DetectorConfig(**settings.pop("detector", {})),
            **settings,
        )


DEFAULT_POLICY = Policy()
