"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tunemart.plans import full_run
from tunemart.plans.cleaning import jobs as cleaning
from tunemart.plans.cleaning import queries as cleaning_queries
from tunemart.plans.cube import jobs as cube
from tunemart.plans.cube import queries as cube_queries
from tunemart.plans.enrichment import jobs as enrichment
from tunemart.plans.enrichment import queries as enrichment_queries
from tunemart.plans.labelling import jobs as labelling
from tunemart.plans.labelling import queries as labelling_queries
from tunemart.plans.profiling import jobs as profiling
from tunemart.plans.profiling import queries as profiling_queries
from tunemart.plans.reports import jobs as reports
from tunemart.plans.reports import queries as report_queries
from tunemart.plans.warehouse import jobs as warehouse
from tunemart.plans.warehouse import queries as warehouse_queries
from tunemart.plans.warehouse import yearly
from tunemart.plans.warehouse.appending import append_delivery
from tunemart.plans.warehouse.audit import table_names
from tunemart.plans.warehouse.database import load_database, refresh_database
from tunemart.session import create_session
from tunemart.sources.catalog import Catalog
from tunemart.sources.sql_tables import Database
from tunemart.sources.store import write_table
from tunemart.streaming import jobs as streaming
from tunemart.streaming import queries as streaming_queries

_QUERY_MODULES = (
    profiling_queries,
    cleaning_queries,
    enrichment_queries,
    labelling_queries,
    warehouse_queries,
    report_queries,
    cube_queries,
    streaming_queries,
)
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> None:
    """Run a query on a catalog folder and show the first rows, or write all rows to ``output``."""
    if name not in QUERIES:
        raise SystemExit(
            f"There is no query {name!r}. The queries are:\n{_format_query_list()}"
        )
    result = QUERIES[name](spark, data_dir)
    if output:
        write_table(result, output)
    else:
        result.show(truncate=40)


def copy_to_database(
    spark: SparkSession,
    data_dir: str,
    url: str,
    user: str = "",
    password_variable: str = "",
    replace: bool = False,
) -> None:
    """Load a warehouse into the empty tables of a SQL database, or replace their existing rows.

    ``password_variable`` names the environment variable that holds the password, which keeps it
    off the command line.
    """
    catalog = Catalog(spark, data_dir)
    load_database(
        catalog,
        _build_database(url, user, password_variable),
        table_names(catalog),
        replace,
    )


def refresh_sql_database(
    spark: SparkSession,
    data_dir: str,
    url: str,
    reports: str,
    user: str = "",
    password_variable: str = "",
) -> None:
    """Refresh a SQL warehouse that enforces key constraints, writing rejected rows to ``reports``.

    ``password_variable`` names the environment variable that holds the password.
    """
    database = _build_database(url, user, password_variable)
    refresh_database(Catalog(spark, data_dir), database, Catalog(spark, reports))


JOBS = (
    full_run.run_all_stages,
    full_run.clean_and_label_deliveries,
    profiling.profile_track_delivery,
    profiling.profile_artist_delivery,
    profiling.profile_unknown_delivery,
    cleaning.ingest_track_deliveries,
    cleaning.ingest_single_files,
    cleaning.flatten_delivery,
    cleaning.clean_track_delivery,
    cleaning.validate_track_delivery,
    enrichment.ingest_artist_delivery,
    enrichment.flatten_entities,
    enrichment.enrich_artist_delivery,
    enrichment.clean_artist_delivery,
    enrichment.prepare_artist_delivery,
    labelling.label_track_delivery,
    labelling.train_melody_model,
    warehouse.build_warehouse_exports,
    warehouse.export_warehouse,
    warehouse.load_warehouse,
    warehouse.copy_warehouse_sample,
    warehouse.merge_track_delivery,
    warehouse.merge_artist_delivery,
    append_delivery,
    yearly.store_by_year,
    yearly.date_undated_songs,
    copy_to_database,
    refresh_sql_database,
    reports.refresh_reports,
    cube.process_cube,
    cube.store_cube_cells,
    cube.total_year_spans,
    cube.total_cube_cells,
    streaming.follow_tracks,
    streaming.follow_delivery_quality,
    streaming.follow_play_totals,
    streaming.follow_trend_alerts,
    streaming.follow_region_totals,
    streaming.follow_melody_scores,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tunemart").setLevel(logging.INFO)
    job(SparkSession.getActiveSession() or create_session(), **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each subcommand from a job's signature and docstring."""
    parser = argparse.ArgumentParser(
        prog="tunemart", description="Run a catalogue job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "").replace("%", "%%")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.partition("\n")[0],
            description=description,
            epilog=_format_query_list() if job is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _session, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{_to_kebab_case(parameter.name)}", **_build_option_kwargs(parameter)
            )
    return parser


def _build_database(url: str, user: str, password_variable: str) -> Database:
    return Database(
        url, user or None, os.environ[password_variable] if password_variable else None
    )


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, object]:
    annotation = parameter.annotation
    default = parameter.default
    kwargs = {"required": True}
    if default is not parameter.empty:
        kwargs = {"default": default, "help": "default: %(default)r"}
    if annotation is bool:
        return {**kwargs, "action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Literal:
        return {**kwargs, "choices": get_args(annotation)}
    if get_origin(annotation) is Sequence:
        (element_type,) = get_args(annotation)
        return {
            **kwargs,
            "nargs": "+",
            "type": next(iter(get_args(element_type)), element_type),
        }
    return {**kwargs, "type": annotation}


def _format_query_list() -> str:
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query_fn)}" for name, query_fn in QUERIES.items()
    )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
