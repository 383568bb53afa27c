"""Anti-money-laundering transaction monitoring on Apache Spark."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from fundsieve.jobs.alert_ranking import rank_open_alerts, train_outcome_model
from fundsieve.jobs.build import Build
from fundsieve.jobs.live import STREAMING_TABLES, create_streaming_job
from fundsieve.jobs.nightly import run_nightly
from fundsieve.jobs.publishing import register_views
from fundsieve.jobs.recipes import SILVER_TABLES
from fundsieve.plans.star.dimensions import (
    FULL_HISTORY,
    RATING_HISTORY,
    RATING_HISTORY_CURRENT_DETAILS,
)
from fundsieve.quality.history import summary
from fundsieve.queries.catalog import QUERIES
from fundsieve.schemas import SOURCES
from fundsieve.session import start_session
from fundsieve.sources.warehouse import Warehouse
from fundsieve.streaming.ingest import load_bronze
from fundsieve.streaming.replay import read_transaction_stream

_CUSTOMER_HISTORY = {
    "rating": RATING_HISTORY,
    "current-details": RATING_HISTORY_CURRENT_DETAILS,
    "full": FULL_HISTORY,
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fundsieve").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _nightly(arguments: Namespace) -> None:
    """Run or resume the nightly batch, and print the gates' verdicts and the rules that could not run."""
    spark = start_session(arguments.master)
    if arguments.decisions:
        decisions = spark.read.schema(SOURCES["case_reviews"].schema).parquet(
            arguments.decisions
        )
        Warehouse(spark, arguments.warehouse).replace("case_reviews", decisions)
    history = _CUSTOMER_HISTORY[arguments.customer_history]
    folders = arguments.landing, arguments.warehouse
    warehouse = run_nightly(
        spark, *folders, arguments.as_of, history, database=arguments.database
    )
    summary(warehouse["dq_results"]).orderBy("stage", "check_result").show(truncate=100)
    unusable = warehouse["unusable_rules"]
    unusable.show(unusable.count(), truncate=False)


def _load(arguments: Namespace) -> None:
    """Load newly landed CSV files into bronze."""
    load_bronze(
        Warehouse(start_session(arguments.master), arguments.warehouse),
        arguments.landing,
        arguments.every,
    )


def _stream(arguments: Namespace) -> None:
    """Keep a table of alerts or figures current from raw transactions that arrive as Parquet files."""
    warehouse = Warehouse(start_session(arguments.master), arguments.warehouse)
    job = create_streaming_job(
        arguments.table, Build(warehouse, warehouse, arguments.as_of), arguments.every
    )
    job(read_transaction_stream(warehouse.spark, arguments.inbox))


def _kpis(arguments: Namespace) -> None:
    """Print the first rows of each KPI view over a warehouse."""
    warehouse = Warehouse(start_session(arguments.master), arguments.warehouse)
    for name, view in register_views(warehouse, arguments.as_of).items():
        print(name)
        view.show(25, truncate=False)


def _train(arguments: Namespace) -> None:
    """Learn to rank alerts from the decisions made before the as-of date, and save the model in the warehouse."""
    scored = train_outcome_model(_build_from_last_batch(arguments), arguments.as_of)
    scored.groupBy("data_split", "is_confirmed").agg(
        {"*": "count", "probability": "avg"}
    ).show()


def _rank(arguments: Namespace) -> None:
    """Score the open alerts with the saved model into the table alert_priorities, and print the most urgent."""
    rank_open_alerts(_build_from_last_batch(arguments)).orderBy(
        "probability", ascending=False
    ).show(25, truncate=40)


def _unused(arguments: Namespace) -> None:
    """List the data folders that no table needs any more. While nothing runs, they can be removed."""
    for folder in Warehouse(
        start_session(arguments.master), arguments.warehouse
    ).unused_folders():
        print(folder)


def _query(arguments: Namespace) -> None:
    """Run a ready-made query over a folder of source tables."""
    result = QUERIES[arguments.name](
        start_session(arguments.master), arguments.data_dir
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(25, truncate=40)


def _list(arguments: Namespace) -> None:
    """Name the ready-made queries."""
    print(
        "".join(
            f"{name:32}{query.__doc__.splitlines()[0]}\n"
            for name, query in QUERIES.items()
        ),
        end="",
    )


def _build_from_last_batch(arguments: Namespace) -> Build:
    """A build that starts from the silver tables and the alerts which the last batch stored."""
    warehouse = Warehouse(start_session(arguments.master), arguments.warehouse)
    build = Build(warehouse, warehouse, arguments.as_of)
    for name in (*SILVER_TABLES, "customer_base_risk", "alerts"):
        build.use(name, warehouse[name])
    return build


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fundsieve", description=__doc__)
    parser.add_argument(
        "--master",
        help="where Spark runs, such as local[8]; by default spark-submit decides",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command) -> ArgumentParser:
        sub = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        return sub

    nightly, load, stream, kpis = map(add, (_nightly, _load, _stream, _kpis))
    train, rank, unused, query, _ = map(add, (_train, _rank, _unused, _query, _list))
    for sub in (nightly, load):
        sub.add_argument(
            "--landing",
            required=True,
            help="the folder where CSV extracts land, one folder per feed",
        )
    for sub in (nightly, load, stream, kpis, train, rank, unused):
        sub.add_argument(
            "--warehouse", required=True, help="the folder of the stored tables"
        )
    for sub in (nightly, stream, kpis, train, rank):
        sub.add_argument(
            "--as-of",
            required=True,
            type=date.fromisoformat,
            help="the reporting date, YYYY-MM-DD",
        )
    for sub in (load, stream):
        sub.add_argument(
            "--every",
            help="keep running and look for files this often, such as '1 minute'",
        )
    nightly.add_argument(
        "--decisions", help="a Parquet export of all the investigators' decisions"
    )
    nightly.add_argument(
        "--database",
        help="the catalog database in which to name the gold tables and views",
    )
    nightly.add_argument(
        "--customer-history", choices=_CUSTOMER_HISTORY, default="rating"
    )
    stream.add_argument("table", choices=STREAMING_TABLES)
    stream.add_argument(
        "--inbox", required=True, help="the folder where the Parquet files arrive"
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument(
        "data_dir",
        help="the folder that holds raw_transactions.parquet and the other tables",
    )
    query.add_argument(
        "--output",
        help="write the result to this new folder instead of printing its first rows",
    )
    return parser
