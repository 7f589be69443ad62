"""CLI for running jobs from a shell or ``spark-submit``. Paths may be on any Hadoop file system."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlens import labels, schemas
from wardlens.catalog import all_queries
from wardlens.operators.constraints import ConstraintError
from wardlens.plans.ingest.jobs import load_workbooks
from wardlens.plans.maps.datasets import METRICS
from wardlens.plans.report.dashboard import refresh_dashboard
from wardlens.plans.report.jobs import (
    publish_report,
    republish_report,
    workbooks_to_report,
)
from wardlens.plans.report.texts import summary_lines
from wardlens.plans.report.yearly import publish_yearly_reports
from wardlens.plans.upkeep import consolidation
from wardlens.plans.upkeep.editions import reload_latest_edition
from wardlens.plans.upkeep.revisions import apply_revisions
from wardlens.runtime.session import build_session
from wardlens.sources.deliveries import BOUNDARY_FILES
from wardlens.sources.named_sql import run_named_query
from wardlens.sources.outputs import OutputFolder
from wardlens.sources.store import Store
from wardlens.sources.tables import federal_states, local_table
from wardlens.sources.versions import VersionedFolder
from wardlens.sources.workbooks import read_workbooks
from wardlens.streaming import corrections, monitoring
from wardlens.streaming.feed import read_feed
from wardlens.streaming.workbooks import stream_workbooks

Arguments = argparse.Namespace

_OPTIONS = {
    "table": {
        "choices": ["cells", "quarantine", "capacity", "alerts", "activity", "releases"]
    },
    "--states": {"help": "Parquet table of regions (default: the 16 German states)"},
    "--boundaries": {"help": "folder of GeoJSON files (default: no maps)"},
    "--year": {"type": int, "default": labels.REPORTING_YEAR},
    "--years": {
        "type": int,
        "nargs": "+",
        "help": "the years to publish (default: all)",
    },
    "--metric": {
        "choices": list(METRICS),
        "default": "beds_per_100k",
        "help": "shades the map",
    },
    "--label": {
        "action": "append",
        "default": [],
        "metavar": "COLUMN=LABEL",
        "help": "read an indicator, such as fte_physicians, from another measure label",
    },
    "--every": {"help": "keep looking at this interval, such as '5 minutes'"},
    "--param": {"action": "append", "default": [], "metavar": "NAME=VALUE"},
    "--sql-folder": {"help": "folder of .sql files (default: the bundled ones)"},
    "--save": {"help": "write the whole result to this new Parquet folder"},
}


def load(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the store with the observations from a folder of workbooks."""
    print(load_workbooks(spark, args.workbooks, args.store, _read_states(spark, args)))


def follow(spark: SparkSession, args: Arguments) -> None:
    """Incrementally ingest workbooks that are not yet in the store."""
    stream_workbooks(
        args.workbooks, Store(spark, args.store), every=args.every
    ).awaitTermination()


def revise(spark: SparkSession, args: Arguments) -> None:
    """Merge a Parquet table of corrections into the store."""
    apply_revisions(Store(spark, args.store), _read_revisions(spark, args))


def reload(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load each publisher's latest edition, overwriting only the tables and years it covers."""
    store = Store(spark, args.store)
    sheet_rows, unreadable_files = read_workbooks(
        spark, args.workbooks, labels.DATA_SHEET_PREFIX
    )
    outcomes = reload_latest_edition(store, sheet_rows)
    store.publish(unreadable_files=unreadable_files.write.parquet)
    return outcomes.filter("outcome != 'kept'")


def consolidate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the store, newer workbooks and corrections into one value per cell."""
    store = Store(spark, args.store)
    revisions = _read_revisions(spark, args)
    return (
        consolidation.consolidate(store, args.workbooks, revisions)
        .groupBy("source")
        .count()
    )


def watch(spark: SparkSession, args: Arguments) -> None:
    """Maintain one table in the output folder from a stream of Parquet correction files."""
    store = Store(spark, args.store)
    feed = read_feed(spark, args.revisions)
    sink_args = VersionedFolder(spark, args.output), args.every
    match args.table:
        case "cells":
            stream = corrections.track_current_cells(feed, *sink_args)
        case "quarantine":
            stream = corrections.quarantine_invalid(feed, *sink_args)
        case "capacity":
            stream = corrections.track_capacity(
                feed, store.observations(), store.states(), *sink_args
            )
        case "alerts":
            stream = corrections.track_alerts(feed, store.observations(), *sink_args)
        case "activity":
            stream = monitoring.track_activity(feed, *sink_args)
        case "releases":
            stream = monitoring.track_releases(feed, *sink_args)
    stream.awaitTermination()


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files that ``follow`` writes to the store."""
    Store(spark, args.store).compact()


def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the result tables, findings and chart datasets of a store."""
    options = args.year, _resolve_measures(args), args.metric
    return publish_report(
        spark, args.store, args.output, _read_boundaries(spark, args), *options
    )


def yearly(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the regional tables, findings and map for each reporting year."""
    options = args.years, _resolve_measures(args), args.metric
    boundaries = _read_boundaries(spark, args)
    return publish_yearly_reports(spark, args.store, args.output, boundaries, *options)


def republish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge corrections, republish the report and list the findings that changed."""
    store = Store(spark, args.store)
    revisions = _read_revisions(spark, args)
    return republish_report(
        store, revisions, args.output, _read_boundaries(spark, args)
    ).filter("changed")


def run(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Load the workbooks if not already loaded, then publish and summarize the findings."""
    states = _read_states(spark, args)
    findings = workbooks_to_report(
        spark, args.workbooks, args.store, args.output, states
    )
    summary = summary_lines(findings).orderBy("publisher_id", "line_no")
    if args.save:
        return summary
    for line in summary.toLocalIterator():
        print(*line, sep="\t")
    return None


def dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the dashboard views from a published report."""
    return refresh_dashboard(
        spark, args.exports, args.views, _read_boundaries(spark, args)
    )


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named SQL file against the store."""
    parameters = dict(pair.split("=", 1) for pair in args.param)
    return run_named_query(
        Store(spark, args.store), args.name, parameters, args.sql_folder
    )


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query on a folder of input tables."""
    queries = all_queries()
    if args.name not in queries:
        available = "".join(
            f"\n  {name}: {query_fn.__doc__}" for name, query_fn in queries.items()
        )
        raise LookupError(f"Unknown query {args.name!r}. Choose from:{available}")
    return queries[args.name](spark, args.data)


def locate(spark: SparkSession, args: Arguments) -> None:
    """Print the current dataset paths of a store or stream, and the retired paths of any folder."""
    folder = VersionedFolder(spark, args.folder)
    version = folder.current()
    paths_by_name = {name: version.paths(name) for name in version.folders}
    paths_by_name["retired"] = (
        folder.retired() + OutputFolder(spark, args.folder).retired()
    )
    for name, paths in paths_by_name.items():
        for path in paths:
            print(f"{name}\t{path}")


_COMMANDS: dict[Callable[[SparkSession, Arguments], DataFrame | None], str] = {
    load: "workbooks store --states",
    follow: "workbooks store --every",
    revise: "revisions store",
    reload: "workbooks store --save",
    watch: "table revisions store output --every",
    compact: "store",
    consolidate: "workbooks revisions store --save",
    report: "store output --boundaries --year --label --metric --save",
    yearly: "store output --boundaries --years --label --metric --save",
    republish: "revisions store output --boundaries --save",
    run: "workbooks store output --states --save",
    dashboard: "exports views --boundaries --save",
    sql: "name store --param --sql-folder --save",
    query: "name data --save",
    locate: "folder",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wardlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for job, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_OPTIONS.get(arg_name, {}))
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(message)s")
    logging.getLogger("wardlens").setLevel(logging.INFO)
    try:
        result = args.job(build_session(), args)
    except (ConstraintError, FileNotFoundError, LookupError) as error:
        raise SystemExit(str(error)) from error
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(truncate=False)
        print("At most 20 rows are shown. Use --save for the whole result.")


def _read_revisions(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(schemas.REVISIONS).parquet(args.revisions)


def _resolve_measures(args: Arguments) -> dict[str, labels.Measure]:
    defaults = labels.SUPPLY_MEASURES
    overrides = (pair.split("=", 1) for pair in args.label)
    return defaults | {
        column: defaults[column]._replace(label=label) for column, label in overrides
    }


def _read_states(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.states is None:
        return federal_states(spark)
    return spark.read.schema(schemas.STATES).parquet(args.states)


def _read_boundaries(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.boundaries is None:
        return local_table(spark, [], schemas.BOUNDARY_FILES)
    return BOUNDARY_FILES.read(spark, args.boundaries)
