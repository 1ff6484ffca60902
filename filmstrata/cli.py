"""Build and query a lakehouse of film and television catalogue feeds."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from filmstrata.jobs import find_jobs
from filmstrata.layers.reports import catalog_inventory
from filmstrata.marts.load import MARTS, load_marts
from filmstrata.plans.analyses import ANALYSES, load_analyses
from filmstrata.plans.catch_up import catch_up
from filmstrata.plans.journal import Journal
from filmstrata.plans.refresh import STAGES, Lakehouse, layer_under, refresh
from filmstrata.quality.audit import CHECKS, FILE_CHECKS, audit
from filmstrata.session import ObjectStore, build_session
from filmstrata.sinks.targets import CatalogTarget
from filmstrata.sources.feeds import (
    FEEDS_BY_TABLE,
    CORE_FEEDS,
    RATING_UPDATES,
    TITLE_RATINGS,
    TITLE_UPDATES,
    Feed,
)
from filmstrata.sources.lines import read_lines
from filmstrata.streaming.feed_files import ingest_landed_files
from filmstrata.streaming.live import STREAM_JOBS, start_stream_job

_LAYERS = ("bronze", "silver", "gold", "marts", "analyses", "quality")


def _create_session(args: Namespace) -> SparkSession:
    return build_session(
        f"filmstrata {args.command}",
        master=args.master,
        metastore_uri=args.metastore,
        object_store=ObjectStore(args.s3_endpoint) if args.s3_endpoint else None,
        settings=dict(args.conf),
    )


def _create_lakehouse(args: Namespace) -> Lakehouse:
    lakehouse = Lakehouse.under(_create_session(args), args.root, args.prefix)
    return replace(lakehouse, raw_folder=args.raw_folder or lakehouse.raw_folder)


def _get_run_journal(spark: SparkSession, args: Namespace) -> Journal | None:
    return Journal.of_run(spark, args.root, args.run_id) if args.run_id else None


def _read_bronze_ratings(lakehouse: Lakehouse) -> DataFrame | None:
    return (
        lakehouse.bronze.read(TITLE_RATINGS.table)
        if lakehouse.bronze.has(TITLE_RATINGS.table)
        else None
    )


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=40)


def _cmd_refresh(args: Namespace) -> None:
    """Load the source feed files through each layer into the serving tables."""
    lakehouse = _create_lakehouse(args)
    if args.serve_to:
        catalog, _, namespace = args.serve_to.partition(".")
        target = CatalogTarget(
            lakehouse.spark,
            catalog,
            namespace or args.prefix,
            provider=args.provider,
            table_properties=dict(args.table_property),
            partitioned=args.partitioned,
            upper_case=args.upper_case,
        )
        lakehouse = replace(lakehouse, serving=target)
    refresh(
        lakehouse,
        args.deliveries,
        stages=args.stages,
        feeds=[FEEDS_BY_TABLE[table] for table in args.feeds],
        strict=args.strict,
        clean=args.clean,
        outer=args.outer,
        max_shrink=args.max_shrink,
        journal=_get_run_journal(lakehouse.spark, args),
    )


def _cmd_catch_up(args: Namespace) -> None:
    """Merge incremental updates into silver and gold."""
    lakehouse = _create_lakehouse(args)

    def read_updates(feed: Feed, paths: Sequence[str]) -> DataFrame:
        return feed.typed(
            lakehouse.spark.read.schema(feed.delivered_schema).parquet(*paths)
        )

    rating_updates = read_updates(RATING_UPDATES, args.rating_updates)
    title_updates = read_updates(TITLE_UPDATES, args.title_updates)
    print(
        f"rewrote {len(catch_up(lakehouse.silver, lakehouse.gold, rating_updates, title_updates))} partitions of the final fact"
    )


def _cmd_marts(args: Namespace) -> None:
    """Build the analytical marts from the silver tables."""
    lakehouse = _create_lakehouse(args)
    marts = layer_under(lakehouse.spark, args.root, args.prefix, "marts")
    journal = _get_run_journal(lakehouse.spark, args)
    load_marts(
        lakehouse.silver,
        marts,
        args.only,
        delivered_ratings=_read_bronze_ratings(lakehouse),
        journal=journal,
    )


def _cmd_analyses(args: Namespace) -> None:
    """Build the graph analysis, estimate and prediction tables from the silver tables."""
    lakehouse = _create_lakehouse(args)
    analyses = layer_under(lakehouse.spark, args.root, args.prefix, "analyses")
    load_analyses(
        lakehouse.silver,
        analyses,
        args.only,
        journal=_get_run_journal(lakehouse.spark, args),
    )


def _cmd_check(args: Namespace) -> None:
    """Run data quality checks on the raw files and silver tables, and store the findings."""
    lakehouse = _create_lakehouse(args)
    checks = dict.fromkeys([*args.only, *args.fail_on])
    lines = (
        read_lines(lakehouse.spark, lakehouse.raw_folder)
        if FILE_CHECKS.keys() & checks
        else None
    )
    quality = layer_under(lakehouse.spark, args.root, args.prefix, "quality")
    counts = audit(
        lines,
        lakehouse.silver,
        quality,
        checks,
        delivered_ratings=_read_bronze_ratings(lakehouse),
    )
    findings = dict(counts.take(len(checks)))
    for name, count in findings.items():
        print(f"{name:32}{count}")
    if failed := [name for name in args.fail_on if findings[name]]:
        raise SystemExit(f"failed checks: {', '.join(failed)}")


def _cmd_ingest(args: Namespace) -> None:
    """Append one feed's newly landed files to bronze and silver."""
    lakehouse = _create_lakehouse(args)
    ingest_landed_files(
        args.landing, FEEDS_BY_TABLE[args.feed], lakehouse.bronze, lakehouse.silver
    )


def _cmd_stream(args: Namespace) -> None:
    """Stream update files from a landing folder to keep a table up to date."""
    lakehouse = _create_lakehouse(args)
    query = start_stream_job(
        args.job,
        args.landing,
        lakehouse.silver,
        lakehouse.gold,
        args.interval,
        args.max_batch_bytes,
    )
    query.awaitTermination()


def _cmd_inventory(args: Namespace) -> None:
    """List the columns and row counts of all stored tables."""
    spark = _create_session(args)
    _output_result(
        catalog_inventory(
            {name: layer_under(spark, args.root, args.prefix, name) for name in _LAYERS}
        ),
        args,
    )


def _cmd_sql(args: Namespace) -> None:
    """Run a SQL statement on the tables of one layer."""
    lakehouse = _create_lakehouse(args)
    layer = (
        lakehouse.serving
        if args.layer == "serving"
        else layer_under(lakehouse.spark, args.root, args.prefix, args.layer)
    )
    layer.use()
    _output_result(lakehouse.spark.sql(args.statement), args)


def _cmd_run(args: Namespace) -> None:
    """Run one job on a folder of Parquet extracts."""
    _output_result(find_jobs()[args.job](_create_session(args), args.extracts), args)


def _cmd_jobs(args: Namespace) -> None:
    """List the jobs that can be run on extracts."""
    for name, job in find_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _parse_fraction(text: str) -> float:
    if not 0 <= float(text) <= 1:
        raise ArgumentTypeError(f"{text} is not between 0 and 1")
    return float(text)


def _build_parser() -> ArgumentParser:
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }

    cluster_parser = ArgumentParser(add_help=False)
    cluster_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    cluster_parser.add_argument(
        "--metastore", metavar="URI", help="Hive metastore that keeps the tables"
    )
    cluster_parser.add_argument(
        "--s3-endpoint", metavar="URL", help="S3-compatible store behind s3a:// paths"
    )
    cluster_parser.add_argument(
        "--conf", **key_value_kwargs, help="further Spark setting"
    )

    lakehouse_parser = ArgumentParser(add_help=False, parents=[cluster_parser])
    lakehouse_parser.add_argument(
        "--root", required=True, help="folder of the lakehouse"
    )
    lakehouse_parser.add_argument(
        "--prefix", default="catalogue", help="start of the database names"
    )
    lakehouse_parser.add_argument(
        "--raw-folder", help="folder of the raw files, if not <root>/raw"
    )

    resume_parser = ArgumentParser(add_help=False)
    resume_parser.add_argument(
        "--run-id", help="name of this run; give it again to resume the run"
    )

    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="new folder for the whole result as Parquet"
    )
    output_parser.add_argument(
        "--rows", type=int, default=40, help="rows to show when there is no --output"
    )

    parser = ArgumentParser(prog="filmstrata", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    add_arg = add_command("refresh", _cmd_refresh, lakehouse_parser, resume_parser)
    add_arg(
        "--deliveries", help="folder of the delivered .tsv files, for the raw stage"
    )
    add_arg("--stages", nargs="+", choices=STAGES, default=STAGES)
    add_arg(
        "--feeds",
        nargs="+",
        choices=FEEDS_BY_TABLE,
        default=[feed.table for feed in CORE_FEEDS],
    )
    add_arg(
        "--all-feeds",
        dest="feeds",
        action="store_const",
        const=list(FEEDS_BY_TABLE),
        help="also episodes and crew",
    )
    add_arg("--strict", action="store_true", help="stop at a value that is no number")
    add_arg(
        "--clean",
        action="store_true",
        help="quarantine invalid rows and drop duplicates in silver",
    )
    add_arg(
        "--outer",
        action="store_true",
        help="keep titles and people with missing lists in the facts",
    )
    add_arg(
        "--max-shrink",
        type=_parse_fraction,
        metavar="SHARE",
        help="serve nothing if a table would lose more of its rows",
    )
    add_arg(
        "--serve-to",
        metavar="CATALOG.NAMESPACE",
        help="serve from this external database",
    )
    add_arg("--provider", help="table provider of the external database's connector")
    add_arg(
        "--table-property",
        **key_value_kwargs,
        help="for the connector; may use {sort_by} and {partition_by}",
    )
    add_arg(
        "--partitioned", action="store_true", help="the connector takes PARTITIONED BY"
    )
    add_arg(
        "--upper-case",
        action="store_true",
        help="the database folds table names to capitals",
    )

    add_arg = add_command("catch-up", _cmd_catch_up, lakehouse_parser)
    add_arg("--rating-updates", nargs="+", default=[], metavar="PARQUET")
    add_arg("--title-updates", nargs="+", default=[], metavar="PARQUET")

    add_arg = add_command("marts", _cmd_marts, lakehouse_parser, resume_parser)
    add_arg(
        "--only",
        nargs="+",
        choices=MARTS,
        default=list(MARTS),
        metavar="MART",
        help="any of: %(choices)s",
    )

    add_arg = add_command("analyses", _cmd_analyses, lakehouse_parser, resume_parser)
    add_arg(
        "--only",
        nargs="+",
        choices=ANALYSES,
        default=ANALYSES,
        metavar="ANALYSIS",
        help="any of: %(choices)s",
    )

    add_arg = add_command("check", _cmd_check, lakehouse_parser)
    add_arg(
        "--only",
        nargs="+",
        choices=CHECKS,
        default=CHECKS,
        metavar="CHECK",
        help="any of: %(choices)s",
    )
    add_arg(
        "--fail-on",
        nargs="+",
        choices=CHECKS,
        default=[],
        metavar="CHECK",
        help="fail if these find anything",
    )

    add_arg = add_command("ingest", _cmd_ingest, lakehouse_parser)
    add_arg("feed", choices=FEEDS_BY_TABLE)
    add_arg(
        "--landing", required=True, help="folder in which the feed's .tsv files land"
    )

    add_arg = add_command("stream", _cmd_stream, lakehouse_parser)
    add_arg("job", choices=STREAM_JOBS)
    add_arg(
        "--landing",
        required=True,
        help="folder with the subfolders rating_updates and title_updates",
    )
    add_arg(
        "--interval",
        help='such as "5 minutes"; without it the job stops when it has caught up',
    )
    add_arg(
        "--max-batch-bytes",
        type=int,
        metavar="BYTES",
        help="work off a backlog in batches of about this size",
    )

    add_command("inventory", _cmd_inventory, lakehouse_parser, output_parser)

    add_arg = add_command("sql", _cmd_sql, lakehouse_parser, output_parser)
    add_arg("statement")
    add_arg("--layer", choices=[*_LAYERS, "serving"], default="serving")

    add_arg = add_command("run", _cmd_run, cluster_parser, output_parser)
    add_arg(
        "job", choices=find_jobs(), metavar="JOB", help="a name from the jobs command"
    )
    add_arg("--extracts", required=True, help="folder with a <table>.parquet per feed")

    add_command("jobs", _cmd_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("filmstrata").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.action(args)
