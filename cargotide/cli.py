"""CLI entry point: ``python -m cargotide JOB --option ...`` or ``spark-submit cargotide/__main__.py JOB ...``.

Options are generated from each job's function signature, so the two stay in sync. Job metrics are printed as JSON.
"""

import argparse
import inspect
import json
import logging
import signal
from collections.abc import Callable, Iterator, Sequence
from dataclasses import fields, is_dataclass, replace
from functools import partial

from cargotide.catalog import discover_queries
from cargotide.operators.feeds import DEMAND, SUPPLY
from cargotide.plans import (
    backfill,
    fleet,
    forecasts,
    incremental,
    ingest,
    lateness,
    matching,
    network,
    publish,
    recovery,
    sketches,
)
from cargotide.results import JobResult
from cargotide.session import build_session
from cargotide.sources.tables import write_table
from cargotide.sources.topics import STATUS_TOPIC, TASK_TOPIC
from cargotide.sources.workspace import scratch_scope
from cargotide.streaming import (
    alerts,
    chain,
    counting,
    dispatcher,
    feeds,
    health,
    monitors,
    on_broker,
)
from cargotide.streaming import fleet as live_fleet
from cargotide.streaming import matching as live_matching
from cargotide.streaming.runner import Run

JOBS: dict[str, Callable[..., JobResult]] = {
    "count-trucks": partial(counting.run_counts, side=SUPPLY),
    "count-tasks": partial(counting.run_counts, side=DEMAND),
    "match-counts": live_matching.run_matching,
    "run-chain": chain.run_chain,
    "run-log-chain": chain.run_log_chain,
    "run-on-broker": on_broker.run_from_properties,
    "check-health": health.run_health_check,
    "dispatch": dispatcher.run_dispatcher,
    "relay-statuses": feeds.run_status_relay,
    "enrich-tasks": feeds.run_task_enrichment,
    "dedup-tasks": feeds.run_task_dedup,
    "ingest-statuses-live": partial(feeds.run_live_ingest, topic=STATUS_TOPIC),
    "ingest-tasks-live": partial(feeds.run_live_ingest, topic=TASK_TOPIC),
    "watch-balance": monitors.run_city_balance,
    "watch-countries": monitors.run_country_demand,
    "watch-sessions": monitors.run_truck_sessions,
    "watch-positions": monitors.run_position_heatmap,
    "watch-unserved": alerts.run_unserved_alerts,
    "watch-availability": live_fleet.run_availability_changes,
    "watch-fleet": live_fleet.run_fleet_board,
    "backfill-trucks": partial(backfill.run_count_backfill, side=SUPPLY),
    "backfill-tasks": partial(backfill.run_count_backfill, side=DEMAND),
    "backfill-chain": backfill.run_dispatch_backfill,
    "backfill-log": backfill.run_log_backfill,
    "publish-statuses": publish.run_status_publish,
    "publish-tasks": publish.run_task_publish,
    "publish-locations": publish.run_location_publish,
    "export-counts": publish.run_counts_export,
    "archive-statuses": publish.run_status_archive,
    "ingest-statuses": partial(ingest.run_topic_ingest, topic=STATUS_TOPIC),
    "ingest-tasks": partial(ingest.run_topic_ingest, topic=TASK_TOPIC),
    "ingest-status-versions": ingest.run_versioned_status_ingest,
    "recover-records": recovery.run_recovery,
    "ingest-locations": ingest.run_location_ingest,
    "validate-feeds": ingest.run_feed_validation,
    "merge-counts": incremental.run_count_merge,
    "merge-statuses": incremental.run_status_merge,
    "correct-demand": incremental.run_demand_correction,
    "measure-counts": lateness.run_measured_counts,
    "export-late": lateness.run_late_export,
    "compact-supply": matching.run_compaction,
    "build-spells": fleet.run_spell_history,
    "build-sketches": sketches.run_fleet_sketches,
    "plan-rebalancing": network.run_rebalancing,
    "train-demand": forecasts.run_demand_forecast,
    "train-shortage": forecasts.run_shortage_risk,
    "train-availability": forecasts.run_availability_prediction,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cargotide").setLevel(logging.INFO)
    job_kwargs = {
        param.name: _resolve_argument(param, args)
        for param in _get_cli_parameters(args.function)
    }
    spark = build_session(f"cargotide {args.job}")
    with scratch_scope(spark):
        if args.job == "query":
            name = args.function.__name__
            result = JobResult(
                name,
                write_table(args.function(spark, **job_kwargs), args.output_dir, name),
            )
        else:
            result = args.function(spark=spark, **job_kwargs)
        print(json.dumps(result.figures or {"rows": result.table.count()}))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cargotide", description="Match truck supply with transport demand."
    )
    job_subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_options(job_subparsers.add_parser(name, **_get_help_kwargs(job)), job)
    query_parser = job_subparsers.add_parser(
        "query", help="Write the result of a query."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in discover_queries().items():
        subparser = query_subparsers.add_parser(name, **_get_help_kwargs(query))
        subparser.add_argument("--output-dir", required=True)
        _add_options(subparser, query)
    return parser


def _get_help_kwargs(function: Callable) -> dict[str, str]:
    docstring = inspect.getdoc(getattr(function, "func", function)).replace("``", "")
    return {
        "help": docstring.splitlines()[0].replace("%", "%%"),
        "description": docstring,
    }


def _get_cli_parameters(function: Callable) -> Iterator[inspect.Parameter]:
    bound_names = {"spark", *getattr(function, "keywords", {})}
    return (
        param
        for name, param in inspect.signature(function).parameters.items()
        if name not in bound_names
    )


def _get_rule_options(param: inspect.Parameter) -> dict[str, str]:
    """Map each field of a rule to its option name, e.g. ``window_ms``, ``window_grace_ms``, ``match_tolerance_ms``."""
    prefix = f"{param.name}_"
    return {
        field.name: prefix + field.name.removeprefix(prefix)
        for field in fields(param.default)
    }


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    def add_option(name: str, default: object) -> None:
        flag = f"--{name.replace('_', '-')}"
        if default is inspect.Parameter.empty or default is None:
            parser.add_argument(flag, required=default is not None)
        elif isinstance(default, tuple):
            parser.add_argument(
                flag,
                type=type(default[0]),
                nargs="+",
                default=default,
                help="default: %(default)s",
            )
        else:
            parser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )

    parser.set_defaults(function=function)
    for param in _get_cli_parameters(function):
        if param.annotation is Run:
            parser.add_argument(
                "--state-dir",
                required=True,
                help="the folder that the job resumes from",
            )
            parser.add_argument(
                "--follow", action="store_true", help="keep running until stopped"
            )
            add_option("trigger", Run.trigger)
        elif is_dataclass(param.default):
            for field, option in _get_rule_options(param).items():
                add_option(option, getattr(param.default, field))
        else:
            add_option(param.name, param.default)


def _resolve_argument(param: inspect.Parameter, args: argparse.Namespace) -> object:
    if param.annotation is Run:
        run_config = Run(args.state_dir, args.follow, args.trigger)
        if run_config.follow:
            signal.signal(signal.SIGTERM, lambda *_: run_config.stop.set())
        return run_config
    if is_dataclass(param.default):
        overrides = {
            field: getattr(args, option)
            for field, option in _get_rule_options(param).items()
        }
        return replace(param.default, **overrides)
    return getattr(args, param.name)
