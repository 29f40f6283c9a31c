"""Command-line interface for the jobs: ``python -m chattrail JOB --input ... --output ...``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from chattrail.jobs import backfill, erasure, exports, rebuild, repair, upkeep
from chattrail.models import abandonment
from chattrail.models import routing as routing_model
from chattrail.operators.expectations import Tally
from chattrail.queries.flow import MAIN_MENU
from chattrail.session import build_session
from chattrail.sources.envelopes import EXECUTOR_FILE_GLOB, LandingFolder
from chattrail.streaming import (
    blocks,
    cases,
    layers,
    monitors,
    quality,
    routing,
    scoring,
)
from chattrail.streaming.job import StreamJob
from chattrail.streaming.live import LiveChain
from chattrail.warehouse import Warehouse

Report = dict[str, object]

_STREAMS = {
    "categories": routing.fan_out_categories,
    "distinct-messages": routing.drop_resent,
    "quality-counts": quality.quality_counts,
    "half-hour-counts": monitors.half_hour_counts,
    "error-rate-alerts": monitors.error_rate_alerts,
    "call-error-pairs": monitors.call_error_pairs,
    "case-status": cases.case_status,
    "case-sessions": cases.case_sessions,
    "active-blocks": blocks.active_blocks,
    "blocks-on-arrival": blocks.blocks_on_arrival,
    "blocks-with-idle-expiry": blocks.blocks_with_idle_expiry,
}


def _open_storage(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[LandingFolder, Warehouse]:
    return LandingFolder(spark, args.input, args.name_filter), Warehouse(
        spark, args.output
    )


def _format_quality_report(counts: dict[str, Tally]) -> Report:
    return {rule: rule_counts._asdict() for rule, rule_counts in counts.items()}


def _print_quality(counts: dict[str, Tally]) -> None:
    print(json.dumps(_format_quality_report(counts)), flush=True)


def _run_stream(job: StreamJob, trigger_interval: str | None) -> Report:
    for counts in job.follow(trigger_interval):
        if trigger_interval:
            _print_quality(counts)
    return _format_quality_report(job.quality.tallies())


def _chain(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Incrementally load a landing folder into the bronze, parsed, enriched and fact tables, once or continuously."""
    if not args.every:
        return _format_quality_report(
            layers.run_pipeline(
                *_open_storage(spark, args), args.progress, args.files_per_batch
            )
        )
    (trigger_interval,) = spark.range(1).select(expr(f"INTERVAL {args.every}")).first()
    with LiveChain(
        *_open_storage(spark, args),
        args.progress,
        trigger_interval,
        args.files_per_batch,
        _print_quality,
    ) as job:
        job.wait()
    return _format_quality_report(job.tallies())


def _one_step(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Stream block steps and invocations from a landing folder into one table."""
    return _run_stream(
        blocks.build_one_step_stream(
            *_open_storage(spark, args), args.progress, args.files_per_batch
        ),
        args.every,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Run a standalone streaming job on the input warehouse's bronze table."""
    lines = Warehouse(spark, args.input).bronze.read_stream()
    job = _STREAMS[args.name](
        lines, Warehouse(spark, args.output), f"{args.progress}/{args.name}"
    )
    return _run_stream(job, args.every)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Rebuild and overwrite the fact table from all files in a landing folder."""
    return _format_quality_report(
        rebuild.rebuild_facts(*_open_storage(spark, args), args.readable_tooltips)
    )


def _settle(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Load new landing files, then rebuild the given days' fact partitions to correct blocks affected by late data."""
    landing, warehouse = _open_storage(spark, args)
    counts = layers.run_pipeline(
        landing, warehouse, args.progress, args.files_per_batch
    )
    repair.rebuild_fact_partitions(warehouse.parsed.read(), warehouse.facts, args.days)
    return _format_quality_report(counts)


def _erase(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Erase the given users' conversations from the output warehouse. The input lists one user ID per line."""
    users = spark.read.text(args.input).toDF("user_id").where("user_id != ''")
    return dict(
        erasure.erase_users(Warehouse(spark, args.output), users)
        .groupBy("layer")
        .sum("rows_erased")
        .collect()
    )


def _upkeep(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Compact small files in the fact table's closed daily partitions, and expire partitions past retention."""
    facts = Warehouse(spark, args.output).facts
    partition_actions = upkeep.expire_and_compact_facts(
        facts, args.keep_from, args.open_from, args.file_mb * 2**20
    )
    return dict(partition_actions.groupBy("action").count().collect())


def _train(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Train a model on the parsed events of the input warehouse, and save it to a new output folder."""
    events = Warehouse(spark, args.input).parsed.read()
    if args.kind == "abandonment":
        model = abandonment.train(
            abandonment.build_decision_points(events), args.output
        )
    else:
        model = routing_model.train(
            routing_model.routed_requests(events, MAIN_MENU), args.output
        )
    return {"saved_to": model and args.output}


def _score(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Stream the input warehouse's bronze table through a saved abandonment model."""
    lines = Warehouse(spark, args.input).bronze.read_stream()
    warehouse = Warehouse(spark, args.output)
    return _run_stream(
        scoring.abandonment_scores(
            lines, warehouse, f"{args.progress}/scores", args.model
        ),
        args.every,
    )


def _route(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Apply a saved routing model to free-text requests, one per input line, and write a new Parquet table."""
    texts = spark.read.text(args.input).toDF("input_text")
    path = f"{args.output}/routed_requests"
    routing_model.route(PipelineModel.load(args.model), texts).write.parquet(path)
    return {"written_to": path}


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Overwrite the quarantine table with the input lines that produce no event."""
    landing, warehouse = _open_storage(spark, args)
    return dict(
        rebuild.quarantine_rejected(landing.read(), warehouse)
        .read()
        .groupBy("reason")
        .count()
        .collect()
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Split a folder of text logs into five folders of category CSV exports."""
    export_counts = exports.export_text_logs(spark, args.input, args.output)
    return dict(export_counts.groupBy("category").sum("row_count").collect())


def _master(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Merge a folder of category exports into the master CSV."""
    return {
        "rows_written": exports.build_master(
            spark, args.input, args.output
        ).rows_written
    }


def _text_to_master(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Convert a folder of text logs to category exports, then merge them into the master CSV."""
    return {
        "rows_written": exports.text_logs_to_master(
            spark, args.input, args.output
        ).rows_written
    }


def _backfill(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Backfill days missing from the fact table using a folder of category exports."""
    audit = backfill.backfill_history(Warehouse(spark, args.output).facts, args.input)
    return dict(audit.groupBy("status").count().collect())


def _query(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Run a predefined query on an archive and save the result as a new Parquet table."""
    path = f"{args.output}/{args.query.__name__}"
    args.query(spark, args.input).write.parquet(path)
    return {"written_to": path}


def _day(text: str) -> str:
    return date.fromisoformat(text).isoformat()


def _named_query(name: str) -> Callable:
    module, _, function = name.partition(".")
    try:
        return getattr(import_module(f"chattrail.queries.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no query {name}") from None


_OPTIONS = {
    "--input": {"required": True, "help": "folder to read"},
    "--output": {"required": True, "help": "folder below which to write"},
    "--progress": {"required": True, "help": "folder from which a later run resumes"},
    "--name-filter": {
        "default": EXECUTOR_FILE_GLOB,
        "help": "glob for file names (%(default)s)",
    },
    "--files-per-batch": {
        "type": int,
        "default": layers.FILES_PER_BATCH,
        "help": "micro-batch size (%(default)s)",
    },
    "--every": {
        "help": 'keep running, and look for new input this often, such as "1 minute"'
    },
    "--days": {
        "required": True,
        "nargs": "+",
        "type": _day,
        "help": "local days, such as 2025-03-04",
    },
    "--keep-from": {"required": True, "type": _day, "help": "first local day to keep"},
    "--open-from": {
        "required": True,
        "type": _day,
        "help": "first local day that still grows",
    },
    "--file-mb": {
        "type": int,
        "default": upkeep.TARGET_FILE_BYTES // 2**20,
        "help": "file size (%(default)s)",
    },
    "--model": {"required": True, "help": "folder of a saved model"},
    "kind": {"choices": ("abandonment", "routing")},
    "--readable-tooltips": {
        "action": "store_true",
        "help": "flatten payloads in the tooltip columns",
    },
    "name": {"choices": _STREAMS},
    "query": {
        "type": _named_query,
        "help": "module and name, such as flow.block_visits",
    },
}
_IO_OPTIONS = ("--input", "--output")
_LANDING_STREAM_OPTIONS = (
    *_IO_OPTIONS,
    "--name-filter",
    "--progress",
    "--files-per-batch",
)
_JOBS = {
    "chain": (_chain, *_LANDING_STREAM_OPTIONS, "--every"),
    "settle": (_settle, *_LANDING_STREAM_OPTIONS, "--days"),
    "one-step": (_one_step, *_LANDING_STREAM_OPTIONS, "--every"),
    "stream": (_stream, *_IO_OPTIONS, "name", "--progress", "--every"),
    "rebuild": (_rebuild, *_IO_OPTIONS, "--name-filter", "--readable-tooltips"),
    "quarantine": (_quarantine, *_IO_OPTIONS, "--name-filter"),
    "erase": (_erase, *_IO_OPTIONS),
    "upkeep": (_upkeep, "--output", "--keep-from", "--open-from", "--file-mb"),
    "export": (_export, *_IO_OPTIONS),
    "master": (_master, *_IO_OPTIONS),
    "text-to-master": (_text_to_master, *_IO_OPTIONS),
    "backfill": (_backfill, *_IO_OPTIONS),
    "train": (_train, *_IO_OPTIONS, "kind"),
    "score": (_score, *_IO_OPTIONS, "--model", "--progress", "--every"),
    "route": (_route, *_IO_OPTIONS, "--model"),
    "query": (_query, *_IO_OPTIONS, "query"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chattrail", description="Jobs on a conversational bot's execution logs."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, (handler, *options) in _JOBS.items():
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        command.set_defaults(run=handler)
    commands.choices["one-step"].set_defaults(
        files_per_batch=blocks.ONE_STEP_FILES_PER_BATCH
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its report as JSON."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    print(
        json.dumps(args.run(SparkSession.getActiveSession() or build_session(), args))
    )
