"""The command line: run the batch job, a named query, a load or a streaming job."""

import argparse
import logging
import os
from collections.abc import Sequence
from pathlib import Path

from tillsight.analytics.installments import STANDARD_TERMS, CreditTerms
from tillsight.catalog import (
    QUERIES_BY_AREA,
    QUERIES,
    parameters,
    parse_arguments,
    get_query_summary,
)
from tillsight.incremental.merchant_list import MerchantTable
from tillsight.incremental.replay import replay
from tillsight.incremental.sales import SalesTable
from tillsight.plans.batch import LOG_FILE, BatchRun, BatchSettings
from tillsight.plans.results import POPULAR_MERCHANT_COUNT
from tillsight.quality.rules import STANDARD_RULES, QualityRules
from tillsight.session import open_session
from tillsight.sources.datasets import MERCHANT_UPDATES, MERCHANTS, TRANSACTIONS
from tillsight.sources.readers import read_dataset
from tillsight.storage.outputs import FORMAT_OPTIONS, OutputDirectory
from tillsight.streaming.customers import DenialBurstsJob, ShoppingTripsJob
from tillsight.streaming.feed import read_feed
from tillsight.streaming.quality import CleanSalesJob, QualityFunnelJob
from tillsight.streaming.revenue import HourlyRevenueJob, TopMerchantsJob

log = logging.getLogger(__name__)

ENVIRONMENT_PREFIX = "TILLSIGHT_"

FEED_JOBS = {
    "quality_funnel": QualityFunnelJob,
    "hourly_city_revenue": HourlyRevenueJob,
    "denial_bursts": DenialBurstsJob,
    "shopping_trips": ShoppingTripsJob,
}
FEED_JOBS_WITH_NAMES = {"clean_sales": CleanSalesJob, "top_merchants": TopMerchantsJob}


def _add_option(
    parser: argparse.ArgumentParser, name: str, help_text: str, **kwargs
) -> None:
    """Add ``--some-name``, which falls back to the environment variable ``TILLSIGHT_SOME_NAME``."""
    if "default" in kwargs:
        help_text += " (default: %(default)s)"
    env_value = os.environ.get(ENVIRONMENT_PREFIX + name.upper().replace("-", "_"))
    if env_value is not None:
        kwargs.update(default=env_value, required=False)
    parser.add_argument(f"--{name}", help=help_text, **kwargs)


def _add_amount_options(parser: argparse.ArgumentParser) -> None:
    rules = STANDARD_RULES
    _add_option(
        parser,
        "min-amount",
        "amounts must exceed this",
        type=float,
        default=rules.min_amount,
    )
    _add_option(
        parser,
        "max-amount",
        "the largest valid amount",
        type=float,
        default=rules.max_amount,
    )


def _add_time_zone_option(parser: argparse.ArgumentParser) -> None:
    _add_option(
        parser, "time-zone", "the clocks to read zoned Parquet times on", default="UTC"
    )


def _add_output_options(parser: argparse.ArgumentParser, required: bool) -> None:
    _add_option(parser, "output", "the folder to write to", required=required)
    _add_option(
        parser,
        "format",
        "the output format",
        choices=list(FORMAT_OPTIONS),
        default="csv",
    )


def _add_batch_options(parser: argparse.ArgumentParser) -> None:
    _add_option(
        parser, "transactions", "the payments, a .parquet or .csv path", required=True
    )
    _add_option(
        parser, "merchants", "the merchant list, a .parquet or .csv path", required=True
    )
    _add_output_options(parser, required=True)
    _add_amount_options(parser)
    _add_option(
        parser,
        "popular-merchants",
        "how many to list",
        type=int,
        default=POPULAR_MERCHANT_COUNT,
    )
    terms = STANDARD_TERMS
    _add_option(
        parser,
        "gross-margin",
        "the margin on goods",
        type=float,
        default=terms.gross_margin,
    )
    _add_option(
        parser,
        "default-rate",
        "the risk of a plan",
        type=float,
        default=terms.default_rate,
    )
    _add_option(
        parser,
        "run-log",
        f"where to leave the run's log, if not as {LOG_FILE} in the output",
    )
    _add_time_zone_option(parser)
    parser.set_defaults(run=_run_batch)


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=list(QUERIES), metavar="name", help="see the list command"
    )
    _add_option(parser, "data", "the folder that holds the input tables", required=True)
    _add_output_options(parser, required=False)
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    parser.set_defaults(run=_run_query)


def _add_merge_options(parser: argparse.ArgumentParser) -> None:
    _add_option(
        parser,
        "table",
        "the folder of the table; the first load creates it",
        required=True,
    )
    _add_option(
        parser, "transactions", "the payments, a .parquet or .csv path", required=True
    )
    _add_amount_options(parser)
    _add_time_zone_option(parser)
    parser.set_defaults(run=_merge_sales)


def _add_replay_options(parser: argparse.ArgumentParser) -> None:
    _add_option(parser, "table", "the folder of the stored sales", required=True)
    _add_option(
        parser,
        "quarantine",
        "the folder that holds the quarantine folders",
        required=True,
    )
    _add_option(
        parser, "format", "their format", choices=list(FORMAT_OPTIONS), default="csv"
    )
    _add_amount_options(parser)
    parser.set_defaults(run=_replay_quarantine)


def _add_update_options(parser: argparse.ArgumentParser) -> None:
    _add_option(parser, "table", "the folder of the list", required=True)
    _add_option(
        parser, "updates", "the changes, a .parquet or .csv path", required=True
    )
    _add_option(parser, "merchants", "the records to start from, if the list is new")
    parser.set_defaults(run=_update_merchants)


def _add_follow_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=[*FEED_JOBS, *FEED_JOBS_WITH_NAMES])
    _add_option(
        parser, "inbox", "the folder in which Parquet deliveries appear", required=True
    )
    _add_option(
        parser, "output", "the folder for the job's output and progress", required=True
    )
    _add_option(parser, "merchants", "the merchant list, for jobs that show names")
    _add_option(parser, "every", "keep running at this interval, such as '10 minutes'")
    _add_amount_options(parser)
    parser.set_defaults(run=_follow_feed)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(prog="tillsight", description=__doc__)
    _add_option(parser, "log-file", "also append the log to this local file")
    command = parser.add_subparsers(required=True, metavar="command").add_parser
    _add_batch_options(
        command("batch", help="clean the payments, answer the questions and report")
    )
    _add_query_options(command("query", help="run one named query"))
    _add_merge_options(
        command("merge-sales", help="merge raw payments into a stored sales table")
    )
    _add_replay_options(
        command("replay", help="judge quarantined rows again under corrected bounds")
    )
    _add_update_options(
        command("update-merchants", help="apply changes to a stored merchant list")
    )
    _add_follow_options(
        command("follow", help="run a streaming job over a folder of deliveries")
    )
    command("list", help="describe the named queries").set_defaults(run=_list_queries)
    return parser


def _run_batch(args: argparse.Namespace) -> int:
    settings = BatchSettings(
        args.transactions,
        args.merchants,
        args.output,
        args.format,
        QualityRules(args.min_amount, args.max_amount),
        CreditTerms(args.gross_margin, args.default_rate),
        args.popular_merchants,
        args.run_log,
        args.time_zone,
    )
    statuses = BatchRun(open_session(), settings).run().statuses
    for name, status in statuses.items():
        print(f"{name}: {status}")
    return 0 if set(statuses.values()) == {"written"} else 1


def _run_query(args: argparse.Namespace) -> int:
    query = QUERIES[args.name]
    query_kwargs = parse_arguments(query, args.set)
    spark = open_session()
    result_df = query(spark, args.data, **query_kwargs)
    if args.output:
        OutputDirectory(spark, args.output, args.format).write(args.name, result_df)
    else:
        result_df.show(truncate=60)
    return 0


def _merge_sales(args: argparse.Namespace) -> int:
    spark = open_session()
    rules = QualityRules(args.min_amount, args.max_amount)
    batch_df = read_dataset(spark, args.transactions, TRANSACTIONS, args.time_zone)
    SalesTable(spark, args.table, rules).merge(batch_df)
    return 0


def _replay_quarantine(args: argparse.Namespace) -> int:
    spark = open_session()
    rules = QualityRules(args.min_amount, args.max_amount)
    quarantine = OutputDirectory(spark, args.quarantine, args.format)
    routed_df = replay(quarantine, SalesTable(spark, args.table, rules))
    routed_df.groupBy("old_folder", "destination").count().show(truncate=False)
    return 0


def _update_merchants(args: argparse.Namespace) -> int:
    spark = open_session()
    updates = read_dataset(spark, args.updates, MERCHANT_UPDATES)
    merchant_table = MerchantTable(spark, args.table)
    if args.merchants:
        merchant_table.start_from(read_dataset(spark, args.merchants, MERCHANTS))
    merchant_table.apply(updates)
    return 0


def _follow_feed(args: argparse.Namespace) -> int:
    spark = open_session()
    rules = QualityRules(args.min_amount, args.max_amount)
    if args.job in FEED_JOBS:
        job = FEED_JOBS[args.job](spark, args.output, rules)
    elif args.merchants:
        merchants = read_dataset(spark, args.merchants, MERCHANTS)
        job = FEED_JOBS_WITH_NAMES[args.job](spark, args.output, merchants, rules)
    else:
        raise ValueError(f"The job {args.job} needs --merchants")

    if args.every:
        job.start(read_feed(spark, args.inbox), processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(args.inbox)
        job.result().show(truncate=60)
    return 0


def _list_queries(args: argparse.Namespace) -> int:
    for area, queries in QUERIES_BY_AREA.items():
        print(area)
        for name, query in queries.items():
            print(f"  {name}: {get_query_summary(query)}")
            if param_names := ", ".join(parameters(query)):
                print(f"      parameters: {param_names}")
    return 0


def _configure_logging(log_file: str | None) -> None:
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if log_file:
        Path(log_file).parent.mkdir(parents=True, exist_ok=True)
        handlers.append(logging.FileHandler(log_file, encoding="utf-8"))
    logging.basicConfig(
        format="{asctime} {levelname:7} {message}", style="{", handlers=handlers
    )
    logging.getLogger("tillsight").setLevel(logging.INFO)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, 1 if any output failed, 2 for invalid input or settings."""
    args = build_parser().parse_args(argv)
    _configure_logging(args.log_file)
    try:
        return args.run(args)
    except (FileNotFoundError, ValueError) as exc:
        log.error("%s", exc)
        return 2
