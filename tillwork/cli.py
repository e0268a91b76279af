"""Command-line interface. Each job is a subcommand with arguments derived from its signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession

from tillwork.jobs import (
    branches,
    dates,
    deliveries,
    funnel,
    line_counts,
    loads,
    plates,
    sales,
    summaries,
    timeline,
    training,
)
from tillwork.queries.catalog import save_query
from tillwork.session import build_session
from tillwork.sources.folders import qualify_path, require_no_overlap
from tillwork.sources.lines import open_lines
from tillwork.sources.listed_files import read_file_list
from tillwork.sources.tables import read_with_table_schema
from tillwork.streaming.abandoned import stream_abandoned_visits
from tillwork.streaming.funnel import stream_funnel, stream_purchase_lookup
from tillwork.streaming.funnel_counts import stream_funnel_counts
from tillwork.streaming.plates import stream_plate_registry
from tillwork.streaming.sales import stream_customer_profiles, stream_period_revenue

JOBS: list[Callable[..., DataFrame]] = [
    funnel.build_purchase_lookup,
    funnel.build_funnel,
    funnel.export_ordered_funnel,
    funnel.export_visits,
    sales.build_customer_profiles,
    sales.build_revenue_report,
    sales.store_completed_orders,
    branches.combine_branch_orders,
    branches.publish_branch_revenue,
    timeline.build_timed_funnel,
    timeline.build_purchase_history,
    dates.normalize_newspaper_dates,
    dates.list_range_days,
    plates.check_plates,
    line_counts.count_listed_files,
    loads.load_purchase_log,
    loads.load_visit_log,
    loads.load_order_export,
    loads.load_logs_strictly,
    deliveries.store_lookup,
    deliveries.upsert_lookup,
    deliveries.store_funnel,
    deliveries.refresh_funnel,
    deliveries.store_profiles,
    deliveries.merge_profiles,
    summaries.summarise_customers,
    summaries.summarise_buyers,
    training.segment_customers,
    training.train_completion_model,
    training.train_propensity_model,
    stream_funnel,
    stream_purchase_lookup,
    stream_funnel_counts,
    stream_customer_profiles,
    stream_period_revenue,
    stream_plate_registry,
    stream_abandoned_visits,
    save_query,
]

_CONVERTERS = {int: int, int | None: int, date: date.fromisoformat}
_OUTPUT_FOLDER_PARAMS = ("output_folder", "error_folder", "store_folder")


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all jobs. Parameters with defaults are options; the rest are required."""
    parser = argparse.ArgumentParser(
        prog="tillwork", description="Run one shop analytics job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            converter = _CONVERTERS.get(parameter.annotation, str)
            option = f"--{_to_kebab_case(parameter.name)}"
            if parameter.annotation is bool:
                subparser.add_argument(option, action="store_true")
            elif parameter.default is not parameter.empty:
                subparser.add_argument(
                    option, type=converter, default=parameter.default
                )
            elif parameter.annotation is not SparkSession:
                subparser.add_argument(parameter.name, type=converter)
        subparser.add_argument(
            "--show", type=int, metavar="N", help="print N rows of the result"
        )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Open the inputs specified in the parsed ``args`` and run the selected job."""
    arg_values = vars(args)
    with ExitStack() as exit_stack:
        job_kwargs = {}
        for name, parameter in inspect.signature(args.job).parameters.items():
            if parameter.annotation is DataFrame:
                for output_param in arg_values.keys() & _OUTPUT_FOLDER_PARAMS:
                    require_no_overlap(
                        spark, arg_values[output_param], arg_values[name]
                    )
                job_kwargs[name] = _open_input(
                    spark, name, arg_values[name], exit_stack
                )
            else:
                job_kwargs[name] = (
                    spark if parameter.annotation is SparkSession else arg_values[name]
                )
        result_df = args.job(**job_kwargs)
        if args.show:
            result_df.show(args.show, truncate=False)


def _open_input(
    spark: SparkSession, name: str, path: str, exit_stack: ExitStack
) -> DataFrame:
    """Read ``path`` as raw lines, a file list or a table, based on the job parameter's ``name``."""
    if name.endswith("_lines"):
        return exit_stack.enter_context(open_lines(spark, path))
    if name == "file_list":
        return read_file_list(
            spark, path, dirname(qualify_path(spark, path).rstrip("/"))
        )
    return read_with_table_schema(spark, path, name)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    run_job(build_session(f"tillwork {_to_kebab_case(args.job.__name__)}"), args)
