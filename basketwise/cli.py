"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from typing import get_args, get_origin

from basketwise.jobs import (
    clusters,
    embeddings,
    exploring,
    loading,
    offers,
    recommender,
    refresh,
    serving,
)
from basketwise.plans import by_name
from basketwise.session import create_session
from basketwise.sources.commits import publish
from basketwise.sources.scratch import scratch_scope
from basketwise.streaming import checkout as checkout_streams
from basketwise.streaming import loading as loading_streams
from basketwise.streaming import sales as sales_streams

JOBS = (
    loading.load_sales,
    loading.load_catalog,
    exploring.profile_sales,
    exploring.split_lines,
    exploring.split_customers,
    recommender.train_recommender,
    recommender.fit_full_history,
    recommender.continue_training,
    recommender.backtest_recommender,
    recommender.tune_recommender,
    embeddings.train_embeddings,
    embeddings.backtest_embeddings,
    embeddings.build_related_products,
    embeddings.build_product_groups,
    embeddings.extend_embeddings,
    clusters.choose_clusters,
    clusters.fit_clusters,
    clusters.fit_two_levels,
    clusters.refine_clusters,
    clusters.list_clusters,
    clusters.fit_segments,
    serving.serve_customers,
    serving.serve_products,
    serving.serve_checkout,
    serving.serve_one,
    offers.audit_exposure,
    offers.train_acceptance,
    refresh.refresh_offers,
    loading_streams.stream_sales,
    loading_streams.stream_catalog,
    sales_streams.stream_baskets,
    sales_streams.stream_matrix,
    sales_streams.stream_daily_profile,
    sales_streams.stream_model_error,
    checkout_streams.stream_responses,
    checkout_streams.stream_conversions,
    by_name.query,
)


@scratch_scope()
def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and publish or show its result."""
    options = vars(build_parser().parse_args(argv))
    if "job" not in options:
        print(by_name.describe_queries())
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("basketwise").setLevel(logging.INFO)

    job = options["job"]
    job_kwargs = {
        parameter.name: _resolve_argument(parameter, options)
        for parameter in _get_keyword_parameters(job)
    }
    result = job(create_session(options["master"]), **job_kwargs)
    if options["output"]:
        publish(result, options["output"])
    else:
        result.show(options["show"], truncate=80)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving subcommands from job signatures and help text from job docstrings."""
    parser = argparse.ArgumentParser(
        prog="basketwise", description="Product recommendations from retail sales."
    )
    parser.add_argument(
        "--master", help="where Spark runs; by default, spark-submit decides"
    )
    parser.add_argument(
        "--output",
        help="publish the result as a Parquet table here, instead of showing it",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many rows of the result to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        summary = inspect.getdoc(job).splitlines()[0]
        _add_options(
            subparsers.add_parser(
                job.__name__.replace("_", "-"), help=summary, description=summary
            ),
            job,
        )
    subparsers.add_parser(
        "list-queries", help="Show the ready-made queries and what each is for."
    )
    return parser


def _get_keyword_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add one option per keyword-only parameter, expanding settings dataclasses into one option per field."""
    parser.set_defaults(job=job)
    help_texts = dict(re.findall(r"^(\w+): (.+)$", inspect.getdoc(job), re.MULTILINE))
    for parameter in _get_keyword_parameters(job):
        annotation = parameter.annotation
        if is_dataclass(annotation):
            group = parser.add_argument_group("settings", inspect.getdoc(annotation))
            for field in fields(annotation):
                _add_option(group, field.name, field.type, field.default, "")
        else:
            _add_option(
                parser,
                parameter.name,
                annotation,
                parameter.default,
                help_texts[parameter.name],
            )


def _add_option(
    parser, name: str, annotation: type, default: object, help_text: str
) -> None:
    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {
            "type": (get_args(annotation) or [annotation])[0],
            "nargs": "+" if get_origin(annotation) is Sequence else None,
        }
    required = default is inspect.Parameter.empty
    if not required and default is not None:
        help_text += f" (default: {default})"
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        required=required,
        default=default,
        help=help_text,
        **kwargs,
    )


def _resolve_argument(parameter: inspect.Parameter, options: dict) -> object:
    if is_dataclass(parameter.annotation):
        return parameter.annotation(
            **{
                field.name: options[field.name]
                for field in fields(parameter.annotation)
            }
        )
    return options[parameter.name]
