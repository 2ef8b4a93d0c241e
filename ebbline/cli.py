"""Run a job or a named query. Job options are derived from the job's parameters and settings."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from ebbline.jobs import (
    archive,
    backtest,
    bar_store,
    chart_store,
    daily,
    fetch_plan,
    history,
    ingest,
    training,
)
from ebbline.plans.catalog import QUERIES
from ebbline.session import get_session
from ebbline.sources.tables import write_table
from ebbline.streaming import feed, payloads

JOBS = {
    "daily": daily.run_daily,
    "screen": daily.run_screen,
    "charts": daily.run_chart_report,
    "quarantine": daily.run_quarantine,
    "adjust-splits": daily.run_split_adjustment,
    "publish-charts": chart_store.publish_charts,
    "fetch-chart": chart_store.fetch_chart,
    "backtest": backtest.run_backtest,
    "paper-trade": backtest.run_paper_trading,
    "plan-fetches": fetch_plan.plan_fetches,
    "history": history.write_signal_history,
    "export-history": history.export_alerted_history,
    "backfill": archive.backfill_alerts,
    "schedule-digests": archive.schedule_digests,
    "ingest-feed": ingest.ingest_feed,
    "ingest-revisions": ingest.ingest_revisions,
    "ingest-payloads": ingest.ingest_payloads,
    "list-responses": ingest.list_responses,
    "ingest-research": ingest.ingest_research_files,
    "ingest-listings": ingest.ingest_listings,
    "stack-sources": ingest.stack_sources,
    "create-store": bar_store.create_store,
    "merge-payloads": bar_store.merge_payloads,
    "copy-store": bar_store.copy_store,
    "train-research": training.train_on_research_files,
    "train-log": training.write_action_log,
    "train-agents": training.write_q_tables,
    "recommend": training.recommend,
    "train-direction": training.train_direction_model,
    "stream-alerts": feed.refresh_alerts,
    "stream-indicators": feed.refresh_latest_indicators,
    "stream-weeks": feed.refresh_industry_weeks,
    "stream-health": feed.monitor_feed,
    "stream-payloads": payloads.ingest_landing_payloads,
}

_OPTION_TYPES = {
    str: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    tuple[str, ...]: {"nargs": "+"},
    tuple[int, ...]: {"type": int, "nargs": "*"},
}


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(target).parameters.values()
        if param.name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in _get_cli_parameters(target):
        if dataclasses.is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
            continue
        if parameter.default is parameter.empty:
            option_kwargs = {"required": True}
        else:
            option_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)r",
            }
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            flag, **option_kwargs, **_OPTION_TYPES[parameter.annotation]
        )


def _build_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, object]:
    def resolve_value(parameter: inspect.Parameter) -> object:
        if dataclasses.is_dataclass(parameter.annotation):
            return parameter.annotation(**_build_kwargs(parameter.annotation, args))
        value = getattr(args, parameter.name)
        return tuple(value) if isinstance(value, list) else value

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_cli_parameters(target)
    }


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="ebbline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_options(
            subparsers.add_parser(
                name, help=_get_docstring_summary(job), description=job.__doc__
            ),
            job,
        )
    subparsers.add_parser("queries", help="List the named queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of input tables."
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output-path", help="write the result there, as a Parquet table"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:27}{_get_docstring_summary(query)}")
        return
    spark = get_session(f"ebbline {args.command}")
    if args.command == "query":
        result = QUERIES[args.name](spark, args.data_dir)
        if args.output_path:
            result = write_table(result, args.output_path)
    else:
        job = JOBS[args.command]
        result = job(spark, **_build_kwargs(job, args))
    result.show()
