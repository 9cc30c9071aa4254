"""Build the accident risk map, ask it questions, and run the analyses on top of it."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from hazardgrid.config import SOURCE_FILE_PREFIX
from hazardgrid.jobs import refresh
from hazardgrid.jobs.serving import NotPublishedError, PublishedResults
from hazardgrid.operators.quality import delivery_audit
from hazardgrid.plans.catalog import QUERIES
from hazardgrid.runtime import build_session
from hazardgrid.sources import results
from hazardgrid.sources.deliveries import DeliveryFormat, read_lines
from hazardgrid.streaming.ingest import FileIngest

logger = logging.getLogger("hazardgrid")

_STATISTICS = {
    "overview": PublishedResults.overview,
    "hourly": PublishedResults.hours,
    "causes": PublishedResults.causes,
    "cities": PublishedResults.cities,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. Answers go to stdout, the log to stderr."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (FileNotFoundError, NotPublishedError, ValueError) as error:
        logger.error("%s", error)
        return 1
    except Exception:
        logger.exception("the command failed")
        return 1
    return 0


def _refresh(arguments: argparse.Namespace) -> None:
    """Turn a folder of police CSV files into the published tables."""
    spark = _get_session()
    folder = arguments.results_dir
    file_format = DeliveryFormat(arguments.prefix)
    totals = refresh.refresh(
        spark, arguments.input_dir, folder, file_format, arguments.single_file
    )
    refresh.log_top_rankings(
        results.read_grid(spark, folder), results.CITIES_CSV.read(spark, folder)
    )
    _print_json(dataclasses.asdict(totals))


def _audit(arguments: argparse.Namespace) -> None:
    """Check a folder of police CSV files before a refresh."""
    lines = read_lines(_get_session(), arguments.input_dir)
    audit = delivery_audit(lines, DeliveryFormat(arguments.prefix))
    audit.orderBy("status", "file_name").show(arguments.rows, truncate=False)


def _ingest(arguments: argparse.Namespace) -> None:
    """Append the accidents of newly arrived police CSV files to a table."""
    file_format = DeliveryFormat(arguments.prefix)
    job = FileIngest(
        _get_session(), arguments.input_dir, arguments.job_dir, file_format
    )
    if arguments.every is None:
        _print_json({"accidents": job.catch_up().count()})
    else:
        job.start(processingTime=arguments.every)
        job.spark.streams.awaitAnyTermination()


def _risk(arguments: argparse.Namespace) -> None:
    """Print the risk around one location."""
    _print_json(
        _published(arguments).risk(arguments.lat, arguments.lng, arguments.radius)
    )


def _hotspots(arguments: argparse.Namespace) -> None:
    """Print the most dangerous cells."""
    _print_json(_published(arguments).hotspots(arguments.top))


def _stats(arguments: argparse.Namespace) -> None:
    """Print the overall, hourly, cause or city statistics."""
    _print_json(_STATISTICS[arguments.kind](_published(arguments)))


def _list(arguments: argparse.Namespace) -> None:
    """List the named queries and their parameters."""
    for name, query in QUERIES.items():
        print(
            f"{name}({', '.join(_get_query_parameters(query))})\n    {query.__doc__.splitlines()[0]}"
        )


def _run(arguments: argparse.Namespace) -> None:
    """Run a named query on a folder of Parquet tables."""
    query = QUERIES[arguments.query]
    parameters = _get_query_parameters(query)
    values = {}
    for setting in arguments.settings:
        name, _, text = setting.partition("=")
        if name not in parameters:
            raise ValueError(f"{arguments.query} has no parameter {name!r}")
        values[name] = parameters[name](text)
    result = query(_get_session(), arguments.data_dir, **values)
    if arguments.save is None:
        result.show(arguments.rows, truncate=False)
    else:
        result.write.parquet(arguments.save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hazardgrid", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    delivery, published, shown = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    delivery.add_argument("input_dir", help="folder of police CSV files")
    delivery.add_argument(
        "--prefix", default=SOURCE_FILE_PREFIX, help="how the files' names start"
    )
    published.add_argument("results_dir", help="folder of the published tables")
    shown.add_argument("--rows", type=int, default=50, help="how many rows to show")

    publishing = add(_refresh, delivery, published)
    publishing.add_argument(
        "--single-file", action="store_true", help="one file for each table"
    )
    add(_audit, delivery, shown)

    ingest = add(_ingest, delivery)
    ingest.add_argument(
        "job_dir", help="folder for the accidents and the job's progress"
    )
    ingest.add_argument(
        "--every", help='keep watching at this interval, such as "1 minute"'
    )

    risk = add(_risk, published)
    risk.add_argument("--lat", type=float, required=True)
    risk.add_argument("--lng", type=float, required=True)
    risk.add_argument("--radius", type=float, help="in kilometres; 1 by default")

    add(_hotspots, published).add_argument(
        "--top", type=int, default=20, help="at most 100"
    )
    add(_stats, published).add_argument(
        "kind", nargs="?", default="overview", choices=_STATISTICS
    )
    add(_list)

    run = add(_run, shown)
    run.add_argument(
        "query", choices=QUERIES, metavar="query", help="see the list command"
    )
    run.add_argument("data_dir", help="folder of the input tables")
    run.add_argument(
        "settings", nargs="*", metavar="name=value", help="parameters of the query"
    )
    run.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    return parser


def _get_query_parameters(query: Callable) -> dict[str, type]:
    """A query's optional parameters, each with the type that reads it from text."""
    optional = list(inspect.signature(query).parameters.values())[2:]
    return {
        each.name: str if each.default is None else each.annotation for each in optional
    }


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session("hazardgrid")


def _published(arguments: argparse.Namespace) -> PublishedResults:
    return PublishedResults(_get_session(), arguments.results_dir)


def _print_json(document: dict) -> None:
    print(json.dumps(document, ensure_ascii=False, indent=2))
