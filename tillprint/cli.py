"""Command-line interface. See ``python -m tillprint --help``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import functions as F

from tillprint.features.catalog import Catalog
from tillprint.functions.expressions import literal
from tillprint.functions.parsing import parse_whole_number
from tillprint.plans.diagnostics import DIAGNOSTIC_STEP
from tillprint.plans.runs import LEARNING_STEPS, SCORING_STEPS
from tillprint.plans.steps import Run, StepFailedError, run_status, run_steps
from tillprint.profiles import documents
from tillprint.profiles import jobs as profiles
from tillprint.profiles.targeting import assign_holdout
from tillprint.session import build_session
from tillprint.settings import DEFAULT_SETTINGS, Settings
from tillprint.sources.store import OutputStore
from tillprint.sources.tables import MissingInputError, read_table
from tillprint.streaming.feed import IncrementalPipeline
from tillprint.streaming.summaries import CustomerActivity, DailyRevenue, InvoiceFact


def _load_settings(args: argparse.Namespace) -> Settings:
    return (
        Settings.from_toml(args.settings.read_text("utf-8"))
        if args.settings
        else DEFAULT_SETTINGS
    )


def _load_catalog(store: OutputStore, args: argparse.Namespace) -> Catalog:
    return Catalog.load(read_table(store.spark, args.inputs, "feature_catalog"))


def _run_pipeline(store: OutputStore, args: argparse.Namespace) -> None:
    steps = [*args.steps, *([DIAGNOSTIC_STEP] if args.diagnostics else [])]
    run_steps(Run(args.inputs, store, _load_settings(args)), steps, args.start)
    run_status(store, steps).orderBy("step_no").show(truncate=False)


def _run_export(store: OutputStore, args: argparse.Namespace) -> None:
    settings = _load_settings(args)
    profiles_df = store.read(profiles.PROFILES_TABLE)
    profiles.export_documents(
        store, profiles.stored_documents(store, _load_catalog(store, args))
    )
    profiles.export_target_list(store, profiles_df, settings.targets)
    store.export_csv("exports/target_holdout", assign_holdout(profiles_df, settings))
    print(f"Exported to {store.path('exports')}")


def _show_profile(store: OutputStore, args: argparse.Namespace) -> None:
    catalog = _load_catalog(store, args)
    documents_df = profiles.stored_documents(store, catalog)
    customer_df = documents_df.filter(
        f"customer_id = {parse_whole_number(literal(args.customer))}"
    )
    if args.json:
        output_df = customer_df.select(
            F.to_json(F.struct("*"), {"ignoreNullFields": "false", "pretty": "true"})
        )
    else:
        output_df = documents.render_profile_cards(
            customer_df, profiles.stored_rationale(store, catalog)
        ).select("card")
    print(
        (
            output_df.first()
            or [documents.not_found_message(store.read(profiles.PROFILES_TABLE))]
        )[0]
    )


def _run_stream(store: OutputStore, args: argparse.Namespace) -> None:
    pipeline = IncrementalPipeline(
        store,
        [
            summary_cls(store)
            for summary_cls in (DailyRevenue, CustomerActivity, InvoiceFact)
        ],
    )
    trigger = {"processingTime": args.every} if args.every else {}
    pipeline.follow(args.inbox, **trigger).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillprint", description="Customer analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, help_text: str, reads_inputs: bool = True, **defaults
    ):
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=handler, **defaults)
        subparser.add_argument(
            "--store", required=True, help="folder for tables, models and reports"
        )
        if reads_inputs:
            subparser.add_argument(
                "--inputs", required=True, help="folder of the input tables"
            )
        return subparser

    learn_parser = add_command(
        "learn",
        _run_pipeline,
        "build everything, learning both models",
        steps=LEARNING_STEPS,
    )
    learn_parser.add_argument(
        "--diagnostics", action="store_true", help="also test the learned models"
    )
    score_parser = add_command(
        "score",
        _run_pipeline,
        "build everything with saved models",
        steps=SCORING_STEPS,
        diagnostics=False,
    )
    export_parser = add_command(
        "export",
        _run_export,
        "write profile documents, contact list and hold-out group",
    )
    for subparser in (learn_parser, score_parser):
        subparser.add_argument(
            "--from", dest="start", metavar="STEP", help="resume from this step"
        )
    for subparser in (learn_parser, score_parser, export_parser):
        subparser.add_argument(
            "--settings", type=Path, help="TOML file that overrides the defaults"
        )

    profile_parser = add_command(
        "profile", _show_profile, "show one customer's profile"
    )
    profile_parser.add_argument("customer", help="the customer's id")
    profile_parser.add_argument(
        "--json", action="store_true", help="as a JSON document"
    )

    follow_parser = add_command(
        "follow",
        _run_stream,
        "keep clean lines and summaries current",
        reads_inputs=False,
    )
    follow_parser.add_argument(
        "inbox", help="folder in which Parquet files of raw lines arrive"
    )
    follow_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillprint").setLevel(logging.INFO)
    try:
        args.action(OutputStore(build_session(), args.store), args)
    except (StepFailedError, MissingInputError, ValueError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
