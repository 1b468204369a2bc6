"""Security-alert analytics on Spark: batch jobs, streaming jobs and named queries."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from watchfloor.jobs.analysis import analyse, publish_scorecard
from watchfloor.jobs.curate import curate, curate_from_csv, publish_curated
from watchfloor.jobs.export import export_raw_extract
from watchfloor.jobs.incremental import IncrementalLoad, filter_by_arrival
from watchfloor.jobs.inventory import InventoryHistory
from watchfloor.jobs.rebalance import plan_rebalance
from watchfloor.jobs.refresh import daily_refresh, read_run_log
from watchfloor.jobs.replay import ReplayableLoad
from watchfloor.jobs.retention import RetainedAlerts
from watchfloor.jobs.revisions import RevisedAlerts, publish_version_history
from watchfloor.jobs.star_schema import StarSchema
from watchfloor.operators.reconcile import reconcile_totals
from watchfloor.operators.revisions import get_alerts_as_of
from watchfloor.plans.catalog import QUERIES
from watchfloor.policy import DEFAULT_POLICY, PERIOD_DAYS, Policy
from watchfloor.schemas import RAW_EXPORT_SCHEMAS
from watchfloor.sources.landing import read_inputs, read_landing
from watchfloor.sources.publication import AtomicTableSet
from watchfloor.sources.stores import (
    CatalogStore,
    ParquetStore,
    TableStore,
    create_table_store,
)
from watchfloor.streaming.closures import ClosureStream
from watchfloor.streaming.ingest import (
    CsvIngestStream,
    DeduplicationStream,
    EnrichmentStream,
)
from watchfloor.streaming.inputs import FILES_PER_BATCH, watch_files, watch_table
from watchfloor.streaming.monitors import (
    DailyVolumeStream,
    ShiftKpiStream,
    VolumeAnomalyStream,
)
from watchfloor.streaming.revisions import RevisionStream
from watchfloor.streaming.storms import AssetStormStream

# Stream name -> (job class, source landing table or None for CSV, lookup tables).
_STREAMS = {
    "csv-ingest": (CsvIngestStream, None, ()),
    "enrich": (EnrichmentStream, "alerts", ("assets", "analysts")),
    "deduplicate": (DeduplicationStream, "alerts", ()),
    "daily-volume": (DailyVolumeStream, "alerts", ()),
    "spikes": (VolumeAnomalyStream, "alerts", ()),
    "shift-kpis": (ShiftKpiStream, "alerts", ("analysts",)),
    "storms": (AssetStormStream, "alerts", ()),
    "revisions": (RevisionStream, "alert_revisions", ()),
}

_FOLDER_HELP = {
    "landing": "folder of the landing tables",
    "raw": "folder of the raw CSV exports",
    "curated": "folder of the curated tables",
    "inbox": "folder to watch for new files",
    "revisions": "folder to watch for new files of revisions",
    "output": "folder to write to",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Spark configuration is supplied externally."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    spark = SparkSession.builder.appName(
        f"watchfloor {arguments.command}"
    ).getOrCreate()
    result_df = arguments.run(spark, arguments)
    if result_df is not None:
        result_df.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="watchfloor", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable,
        *folders: str,
        names: Sequence[str] = (),
        policy: bool = True,
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for folder in folders:
            subparser.add_argument(folder, help=_FOLDER_HELP[folder])
        if "curated" in folders:
            store_group = subparser.add_mutually_exclusive_group()
            store_group.add_argument(
                "--csv",
                action="store_true",
                help="the curated tables are CSV, not Parquet",
            )
            store_group.add_argument(
                "--database",
                help="the curated tables are registered in this catalog database",
            )
            subparser.add_argument(
                "--format",
                default="parquet",
                help="format of the curated tables, such as orc or delta",
            )
        if folders[0] == "curated":
            store_group.add_argument(
                "--published",
                action="store_true",
                help="the curated tables were written by publish",
            )
        if policy:
            subparser.add_argument(
                "--policy",
                type=_load_policy,
                default=DEFAULT_POLICY,
                help="JSON file of policy settings",
            )
        return subparser

    add_command("curate", _curate, "landing", "curated")
    csv_parser = add_command("curate-csv", _curate_csv, "raw", "curated")
    csv_parser.add_argument(
        "--multiline", action="store_true", help="quoted fields may hold line breaks"
    )
    for dataset in RAW_EXPORT_SCHEMAS:
        csv_parser.add_argument(
            f"--{dataset}",
            default=dataset,
            help=f"file, folder or pattern in raw (default: {dataset})",
        )
    add_command("analyse", _analyse, "curated", "output")
    add_command("scorecard", _scorecard, "curated", "output")
    refresh_parser = add_command("refresh", _refresh, "landing", "output")
    refresh_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        required=True,
        help="the day after the period's last",
    )
    _add_batch_options(add_command("load-batch", _load_batch, "landing", "output"))
    merge_parser = add_command("merge-revisions", _merge_revisions, "landing", "output")
    merge_parser.add_argument(
        "--load",
        action="store_true",
        help="first replace the stored table with the landing alerts",
    )
    merge_parser.add_argument(
        "--batch-id",
        type=int,
        required=True,
        help="a number that stands for these revisions",
    )
    publish_parser = add_command("publish", _publish, "landing", "output")
    publish_parser.add_argument(
        "--run-id",
        type=int,
        required=True,
        help="a number by which readers can tell this run",
    )
    publish_parser.add_argument(
        "--format",
        default="parquet",
        help="format of the tables, such as parquet, orc or csv",
    )
    compact_parser = add_command("compact", _compact, "output", policy=False)
    compact_parser.add_argument(
        "--first-open",
        type=date.fromisoformat,
        required=True,
        help="the first date to leave alone",
    )
    history_parser = add_command("history", _history, "landing", "output")
    history_parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="show the alerts as they were known at this moment",
    )
    snapshot_parser = add_command(
        "inventory-snapshot", _inventory_snapshot, "landing", "output"
    )
    snapshot_parser.add_argument(
        "--taken-at",
        type=datetime.fromisoformat,
        required=True,
        help="time of the inventory",
    )
    add_command("replay-quarantine", _replay_quarantine, "landing", "output")
    expire_parser = add_command("expire", _expire, "output")
    expire_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        required=True,
        help="the day to count back from",
    )
    expire_parser.add_argument(
        "--keep-days",
        type=int,
        default=PERIOD_DAYS,
        help="days of single alerts to keep",
    )
    expire_parser.add_argument(
        "--load",
        metavar="LANDING",
        help="first replace the stored alerts with those of this folder",
    )
    _add_batch_options(add_command("load-star", _load_star, "landing", "output"))
    add_command("rebalance", _rebalance, "landing", "output")
    add_command("export", _export, "landing", "output", policy=False)
    stream_parser = add_command(
        "stream", _stream, "inbox", "output", names=list(_STREAMS)
    )
    stream_parser.add_argument(
        "--landing",
        help="folder with the inventory and the roster, for enrich and shift-kpis",
    )
    for job_parser in (
        stream_parser,
        add_command(
            "stream-closures", _stream_closures, "inbox", "revisions", "output"
        ),
    ):
        job_parser.add_argument(
            "--every",
            help="keep running with a batch at this interval, such as '5 minutes'",
        )
        job_parser.add_argument(
            "--files-per-batch",
            type=int,
            default=FILES_PER_BATCH,
            help="most files in one batch",
        )
    query_parser = add_command(
        "query", _query, "landing", names=list(QUERIES), policy=False
    )
    query_parser.add_argument(
        "--policy", type=_load_policy, help="JSON file of policy settings"
    )
    query_parser.add_argument(
        "--output",
        help="write the whole result as Parquet to a subfolder of this folder",
    )
    query_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the query's period end, cutoff or as-of date",
    )
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def _add_batch_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--batch-id",
        type=int,
        required=True,
        help="a batch with the same number is replaced",
    )
    parser.add_argument(
        "--since", type=datetime.fromisoformat, help="first arrival time of the batch"
    )
    parser.add_argument(
        "--before",
        type=datetime.fromisoformat,
        help="first arrival time after the batch",
    )


def _curate(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Validate and enrich the landing alerts, and publish the curated tables."""
    return reconcile_totals(
        curate(
            *read_inputs(spark, arguments.landing),
            _create_store(spark, arguments),
            arguments.policy,
        )
    )


def _curate_csv(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Validate and enrich raw CSV exports, and publish the curated tables."""
    locations = {dataset: getattr(arguments, dataset) for dataset in RAW_EXPORT_SCHEMAS}
    return curate_from_csv(
        arguments.raw,
        _create_store(spark, arguments),
        arguments.policy,
        arguments.multiline,
        locations,
    )


def _analyse(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Detect spikes and rank shifts, analysts and tools from the curated tables."""
    curated_tables = _create_store(spark, arguments).read_curated()
    return analyse(
        curated_tables, ParquetStore(spark, arguments.output), arguments.policy
    )["findings"]


def _scorecard(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Write the scorecard's JSON document from the curated tables."""
    curated_tables = _create_store(spark, arguments).read_curated()
    return publish_scorecard(curated_tables, arguments.output, arguments.policy).select(
        "kpi.*"
    )


def _refresh(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Rebuild the curated tables, spikes and scorecard of the reporting period."""
    daily_refresh(
        *read_inputs(spark, arguments.landing),
        arguments.run_date,
        arguments.output,
        arguments.policy,
    )
    return read_run_log(spark, arguments.output).orderBy("run_date", ascending=False)


def _load_batch(spark: SparkSession, arguments: Namespace) -> None:
    """Add newly arrived alerts to the stored wide table and daily volumes."""
    alerts, assets, roster = read_inputs(spark, arguments.landing)
    batch_df = filter_by_arrival(alerts, arguments.since, arguments.before)
    IncrementalLoad(spark, arguments.output, arguments.policy).submit(
        arguments.batch_id, batch_df, assets, roster
    )


def _merge_revisions(spark: SparkSession, arguments: Namespace) -> None:
    """Merge the landing revisions into the stored alerts."""
    revised_alerts = RevisedAlerts(spark, arguments.output, arguments.policy)
    if arguments.load:
        revised_alerts.load(read_landing(spark, arguments.landing, "alerts"))
    revised_alerts.merge(
        read_landing(spark, arguments.landing, "alert_revisions"), arguments.batch_id
    )


def _publish(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Curate the landing alerts and publish all tables atomically."""
    table_set = AtomicTableSet(spark, arguments.output, arguments.format)
    publish_curated(
        *read_inputs(spark, arguments.landing),
        table_set,
        arguments.run_id,
        arguments.policy,
    )
    return reconcile_totals(table_set.current().read_curated())


def _compact(spark: SparkSession, arguments: Namespace) -> None:
    """Compact the closed date partitions of an incrementally loaded wide table."""
    IncrementalLoad(spark, arguments.output).enriched.compact(arguments.first_open)


def _history(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Write every version of each alert with its validity interval."""
    tables = (
        read_landing(spark, arguments.landing, name)
        for name in ("alerts", "alert_revisions")
    )
    history_df = publish_version_history(
        *tables, ParquetStore(spark, arguments.output), arguments.policy
    )
    return get_alerts_as_of(history_df, arguments.at) if arguments.at else history_df


def _inventory_snapshot(spark: SparkSession, arguments: Namespace) -> None:
    """Merge the landing inventory into its history, and enrich alerts with point-in-time asset attributes."""
    history = InventoryHistory(spark, arguments.output, arguments.policy)
    history.submit(read_landing(spark, arguments.landing, "assets"), arguments.taken_at)
    history.attribute(read_landing(spark, arguments.landing, "alerts"))


def _replay_quarantine(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Replay quarantined alerts that pass validation after severity repair. A new folder gets an initial load first."""
    alerts, assets, roster = read_inputs(spark, arguments.landing)
    job = ReplayableLoad(spark, arguments.output, assets, roster, arguments.policy)
    job.load(alerts)
    job.replay()
    return job.readmitted.read()


def _expire(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Roll up alerts older than the retention period into a daily summary."""
    retained_alerts = RetainedAlerts(spark, arguments.output, arguments.policy)
    if arguments.load:
        retained_alerts.load(read_landing(spark, arguments.load, "alerts"))
    retained_alerts.expire(arguments.run_date, arguments.keep_days)
    return retained_alerts.monthly_kpis()


def _load_star(spark: SparkSession, arguments: Namespace) -> None:
    """Add newly arrived alerts to a star schema."""
    alerts, assets, roster = read_inputs(spark, arguments.landing)
    batch_df = filter_by_arrival(alerts, arguments.since, arguments.before)
    StarSchema(spark, arguments.output, arguments.policy).submit(
        arguments.batch_id, batch_df, assets, roster
    )


def _rebalance(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Plan reassignments that balance unfinished alerts within each shift."""
    alerts, _, roster = read_inputs(spark, arguments.landing)
    return plan_rebalance(alerts, roster, arguments.output, arguments.policy)[
        "workload_targets"
    ]


def _export(spark: SparkSession, arguments: Namespace) -> None:
    """Export the alerts, the inventory and the roster as CSV."""
    export_raw_extract(*read_inputs(spark, arguments.landing), arguments.output)


def _stream(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run a streaming job over the files that have arrived since it last ran."""
    job_class, source_table, lookup_names = _STREAMS[arguments.name]
    if lookup_names and not arguments.landing:
        raise SystemExit(
            f"The stream {arguments.name} needs --landing for its {' and '.join(lookup_names)}"
        )
    lookup_dfs = [read_landing(spark, arguments.landing, name) for name in lookup_names]
    if source_table:
        stream_df = watch_table(
            spark, arguments.inbox, source_table, arguments.files_per_batch
        )
    else:
        stream_df = watch_files(spark, arguments.inbox, arguments.files_per_batch)
    return job_class(spark, arguments.output, *lookup_dfs, policy=arguments.policy).run(
        stream_df, arguments.every
    )


def _stream_closures(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Match arriving unfinished alerts with the arriving revisions that close them."""
    job = ClosureStream(spark, arguments.output, arguments.policy)
    alerts = watch_table(spark, arguments.inbox, "alerts", arguments.files_per_batch)
    revisions = watch_table(
        spark, arguments.revisions, "alert_revisions", arguments.files_per_batch
    )
    return job.run(job.combine(alerts, revisions), arguments.every)


def _query(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run a named query and show its first rows."""
    query = QUERIES[arguments.name]
    parameters = inspect.signature(query).parameters
    date_param = next(
        (
            name
            for name, parameter in parameters.items()
            if parameter.annotation is date
        ),
        "date",
    )
    kwargs = {
        name: value
        for name, value in {
            date_param: arguments.date,
            "policy": arguments.policy,
        }.items()
        if value
    }
    if unknown_params := sorted(kwargs.keys() - parameters.keys()):
        raise SystemExit(
            f"The query {arguments.name} takes no {' and no '.join(unknown_params)}"
        )
    result_df = query(spark, arguments.landing, **kwargs)
    return (
        ParquetStore(spark, arguments.output).write(arguments.name, result_df)
        if arguments.output
        else result_df
    )


def _create_store(spark: SparkSession, arguments: Namespace) -> TableStore:
    if arguments.database:
        return CatalogStore(
            spark, arguments.curated, arguments.database, arguments.format
        )
    if getattr(arguments, "published", False):
        return AtomicTableSet(spark, arguments.curated, arguments.format).current()
    return create_table_store(
        spark, arguments.curated, "csv" if arguments.csv else arguments.format
    )


def _load_policy(path: str) -> Policy:
    try:
        return Policy.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error
