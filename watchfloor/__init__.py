"""Security-alert analytics on Apache Spark: curation, triage KPIs, spike detection and a scorecard."""

__version__ = "0.1.0"
