"""Run the warehouse jobs. Every folder may lie on any file system that Spark can reach."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from propmart.catalog import all_queries
from propmart.functions.cleaning import ISO_DATE
from propmart.model import Model
from propmart.plans.dashboard.end_to_end import load_and_rank
from propmart.plans.dashboard.refresh import refresh_pages
from propmart.plans.ingest import deliveries
from propmart.plans.ingest.export import export_model
from propmart.plans.ingest.load import SourceFormat, import_flat
from propmart.plans.releases.growing_star import GrowingStar
from propmart.plans.releases.merge import LocationDimension, SaleTable, each_release
from propmart.plans.star import build, extract
from propmart.session import build_session
from propmart.sources.csv_files import read_lines
from propmart.sources.jdbc import Database
from propmart.sources.namespace import Namespace
from propmart.streaming.ingest import FirstSales, RowLoader
from propmart.streaming.job import StreamJob
from propmart.streaming.signals import ParcelBursts, PriceAlerts
from propmart.streaming.totals import MonthlyTotals

_MAX_DISPLAY_ROWS = 200

_ARGUMENT_HELP = {
    "source": "CSV file or folder of CSV parts with one header, or a path ending in .parquet",
    "folder": "folder of delivered CSV files, whose headers may differ",
    "landing": "namespace for the rows read, the refused files and the malformed lines",
    "model": "namespace of the relational model",
    "star": "namespace of the star schema",
    "target": "namespace to write to",
    "releases": "Parquet table of flat rows with row_order and date_publication",
    "inbox": "folder in which Parquet files of flat rows arrive",
    "url": "JDBC address of the database",
    "name": "a query shown by the command 'queries'",
    "data_dir": "data folder, or the namespace of a relational model",
}

_STREAM_JOBS: dict[str, Callable[[Namespace, Model], StreamJob]] = {
    "load-rows": lambda target, model: RowLoader(target, model.communes),
    "first-sales": lambda target, model: FirstSales(target),
    "monthly-totals": lambda target, model: MonthlyTotals(target),
    "price-alerts": PriceAlerts,
    "parcel-bursts": lambda target, model: ParcelBursts(target),
}


def import_file(spark: SparkSession, source: str, model: str, **layout) -> DataFrame:
    """Load a flat file into the relational model."""
    flat = _resolve_flat_source(spark, source)
    return import_flat(
        flat, Namespace(spark, model), layout=SourceFormat(**layout)
    ).tables


def import_folder(
    spark: SparkSession, folder: str, landing: str, model: str
) -> DataFrame:
    """Load a folder of delivered files into the relational model."""
    report = deliveries.import_folder(
        folder, Namespace(spark, landing), Namespace(spark, model)
    )
    return report.tables


def audit_folder(spark: SparkSession, folder: str, target: str | None) -> DataFrame:
    """Check delivered files without loading them."""
    audit = deliveries.audit_files(read_lines(spark, folder))
    return Namespace(spark, target).write("file_audit", audit) if target else audit


def build_star(spark: SparkSession, model: str, star: str) -> DataFrame:
    """Rebuild the star schema from the relational model."""
    return build.star_row_counts(
        build.build_star(Namespace(spark, model), Namespace(spark, star))
    )


def refresh_dashboard(spark: SparkSession, star: str, target: str) -> DataFrame:
    """Rewrite the dashboard tables from the star schema."""
    return refresh_pages(Namespace(spark, star), Namespace(spark, target))


def run_all(
    spark: SparkSession, source: str, model: str, star: str, target: str, **layout
) -> DataFrame:
    """Import, build the star and refresh the dashboard; show the departments by value."""
    flat = _resolve_flat_source(spark, source)
    written_as = SourceFormat(**layout)
    ranking = load_and_rank(
        flat, Namespace(spark, model), Namespace(spark, star), written_as
    )
    refresh_dashboard(spark, star, target)
    return ranking


def export(spark: SparkSession, model: str, url: str) -> DataFrame:
    """Copy the relational model into a SQL database."""
    return export_model(Model.stored_in(Namespace(spark, model)), Database(spark, url))


def publish(
    spark: SparkSession, model: str, target: str, year: int | None
) -> DataFrame:
    """Publish the extract with one row per sale, whole or for one year."""
    source = Model.stored_in(Namespace(spark, model))
    reporting = Namespace(spark, target)
    if year is None:
        extract.publish_all_years(source, reporting)
    else:
        extract.republish_year(source, reporting, year)
    return extract.read_extract(reporting).groupBy("annee").count().orderBy("annee")


def merge(
    spark: SparkSession, releases: str, model: str, star: str, target: str
) -> DataFrame:
    """Merge releases into copies of the sale table and the location dimension."""
    flat = spark.read.parquet(releases)
    merged = Namespace(spark, target)
    sales = SaleTable(merged)
    locations = LocationDimension(merged)
    sales.start_from(Model.stored_in(Namespace(spark, model)).sales)
    locations.start_from(build.read_star(Namespace(spark, star))[build.LOCATION])
    sales.merge(flat)
    locations.extend(flat)
    return sales.read().groupBy("merge_action").count()


def extend_star(
    spark: SparkSession, releases: str, model: str, target: str
) -> DataFrame:
    """Apply releases one by one to a star that starts from the relational model."""
    namespace = Namespace(spark, target)
    star = GrowingStar(namespace)
    star.start_from(Model.stored_in(Namespace(spark, model)))
    for release, rows in each_release(spark.read.parquet(releases)).items():
        star.apply(rows, release)
    return build.star_row_counts(build.read_star(namespace))


def compact(spark: SparkSession, target: str, keep: int) -> DataFrame:
    """Compact a merged sale table to the states of its latest releases."""
    sales = SaleTable(Namespace(spark, target))
    sales.compact(keep)
    return sales.history().orderBy("as_of", "annee")


def stream(
    spark: SparkSession,
    inbox: str,
    model: str,
    target: str,
    job: str,
    every: str | None,
) -> DataFrame:
    """Work through the inbox with a streaming job, resuming where it last stopped."""
    chosen = _STREAM_JOBS[job](
        Namespace(spark, target), Model.stored_in(Namespace(spark, model))
    )
    chosen.start(inbox, every).awaitTermination()
    return chosen.result()


def query(
    spark: SparkSession, name: str, data_dir: str, target: str | None
) -> DataFrame:
    """Run a ready-made query."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(f"no query is called {name}; the command 'queries' lists them")
    result = queries[name](spark, data_dir)
    return Namespace(spark, target).write(name, result) if target else result


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` and show the start of its result."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command", None)
    if command is None:
        for name, function in all_queries().items():
            print(f"{name:30} {inspect.getdoc(function).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("propmart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    command(spark, **arguments).show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="propmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[..., DataFrame], *positional: str
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for argument in positional:
            subparser.add_argument(argument, help=_ARGUMENT_HELP[argument])
        return subparser

    def describe_source(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--date-format", default=ISO_DATE, help="such as dd/MM/yyyy"
        )
        subparser.add_argument(
            "--multi-line", action="store_true", help="quotes hold line breaks"
        )

    describe_source(add(import_file, "source", "model"))
    add(import_folder, "folder", "landing", "model")
    add(audit_folder, "folder").add_argument(
        "--target", help="store the whole audit here"
    )
    add(build_star, "model", "star")
    add(refresh_dashboard, "star", "target")
    describe_source(add(run_all, "source", "model", "star", "target"))
    add(export, "model", "url")
    add(publish, "model", "target").add_argument(
        "--year", type=int, help="replace only this year"
    )
    add(merge, "releases", "model", "star", "target")
    add(extend_star, "releases", "model", "target")
    add(compact, "target").add_argument(
        "--keep", type=int, default=3, help="states to keep"
    )
    streaming = add(stream, "inbox", "model", "target")
    streaming.add_argument("--job", required=True, choices=_STREAM_JOBS)
    streaming.add_argument(
        "--every", help="keep running, with a batch every e.g. '5 minutes'"
    )
    add(query, "name", "data_dir").add_argument(
        "--target", help="also store the result here"
    )
    commands.add_parser("queries", help="List the ready-made queries.")
    return parser


def _resolve_flat_source(spark: SparkSession, source: str) -> DataFrame | str:
    return spark.read.parquet(source) if source.endswith(".parquet") else source
