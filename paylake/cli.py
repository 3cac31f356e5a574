"""Run the payments warehouse's queries and jobs from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime

from paylake.catalog import get_named_queries
from paylake.domain import DEFAULT_AS_OF, DEFAULT_LOOKBACK, PAYMENT_METHODS
from paylake.layers import Layers
from paylake.plans.refresh import rebuild
from paylake.session import create_session
from paylake.sources.demo import HIGH_ERROR_STATUS_WEIGHTS, DemoData
from paylake.sources.tables import Table
from paylake.sources.warehouse import Warehouse
from paylake.streaming import logs, payments, sessions
from paylake.streaming.job import StreamJob
from paylake.streaming.warehouse import WarehouseStream

# Option parsers, keyed by the type of the option's default value.
_OPTION_PARSERS = {int: int, date: date.fromisoformat, datetime: datetime.fromisoformat}

_STREAM_JOBS: dict[str, type[StreamJob]] = {
    "bronze_ingest": logs.LogIngest,
    "component_errors": logs.ComponentErrors,
    "log_match": logs.LogMatch,
    "clean_transactions": payments.CleanTransactions,
    "hourly_kpis": payments.HourlyKpis,
    "fraud_bands": payments.FraudBands,
    "fraud_alerts": payments.FraudAlerts,
    "customer_sessions": sessions.CustomerSessions,
    "warehouse": WarehouseStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("paylake").setLevel(logging.INFO)
    options.command(options)


def add_query_commands(
    parser: argparse.ArgumentParser, queries: Iterable[Callable]
) -> None:
    """Register each named query as a subcommand of ``parser``."""
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in queries:
        query_parser = subparsers.add_parser(
            query.__name__, description=inspect.getdoc(query)
        )
        _add_query_options(query_parser, query)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="paylake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the named queries").set_defaults(
        command=_list
    )

    run_parser = subparsers.add_parser("run", help="run a named query or job")
    add_query_commands(run_parser, get_named_queries().values())

    stream_parser = subparsers.add_parser(
        "stream", help="follow a landing folder with a streaming job"
    )
    stream_parser.add_argument("job", choices=_STREAM_JOBS)
    stream_parser.add_argument("landing", help="folder in which new input files arrive")
    stream_parser.add_argument(
        "warehouse", help="warehouse that keeps the job's tables and checkpoint"
    )
    stream_parser.add_argument(
        "--every", help="run for good at this interval, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=DEFAULT_AS_OF
    )
    stream_parser.add_argument("--days", type=int, default=DEFAULT_LOOKBACK)
    stream_parser.add_argument("--name", help="the warehouse's name in the catalog")
    stream_parser.set_defaults(command=_stream)

    rebuild_parser = subparsers.add_parser(
        "rebuild", help="rebuild everything from a warehouse's own bronze"
    )
    rebuild_parser.add_argument("warehouse")
    rebuild_parser.add_argument("--name", help="the warehouse's name in the catalog")
    rebuild_parser.set_defaults(command=_rebuild)

    demo_parser = subparsers.add_parser(
        "demo", help="write made-up inputs to try the warehouse on"
    )
    demo_parser.add_argument("data_dir")
    demo_parser.add_argument("--payments", type=int, default=DemoData.payment_count)
    demo_parser.add_argument("--customers", type=int, default=DemoData.customer_count)
    demo_parser.add_argument("--merchants", type=int, default=DemoData.merchant_count)
    demo_parser.add_argument("--seed", type=int, default=0)
    demo_parser.set_defaults(command=_demo)
    return parser


def _add_query_options(parser: argparse.ArgumentParser, query: Callable) -> None:
    """Expose each of a query's keyword arguments as a command-line option."""
    parser.add_argument(
        "data_dir", help="folder of delivered inputs, or a stored warehouse"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )
    params = list(inspect.signature(query).parameters.values())[2:]
    for param in params:
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            type=_OPTION_PARSERS.get(type(param.default), str),
            default=param.default,
            help="default: %(default)s",
        )
    parser.set_defaults(
        command=_run, query=query, keywords=[param.name for param in params]
    )


def _list(options: argparse.Namespace) -> None:
    for name, query in get_named_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    kwargs = {name: getattr(options, name) for name in options.keywords}
    result = options.query(create_session(options.master), options.data_dir, **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _stream(options: argparse.Namespace) -> None:
    spark = create_session(options.master)
    layers = Layers(spark, Warehouse(spark, options.warehouse, options.name))
    job_class = _STREAM_JOBS[options.job]
    job_args = [spark, layers.warehouse.path(Table("streams", options.job))]
    if job_class is payments.FraudBands:
        job_args += [options.as_of, options.days]
    elif job_class is payments.FraudAlerts:
        job_args += [layers.customers, layers.merchants]
    elif job_class is WarehouseStream:
        job_args = [layers.warehouse]
    job = job_class(*job_args)
    query = job.start(options.landing, options.every)
    if options.every:
        spark.streams.awaitAnyTermination()
    query.awaitTermination()
    job.finish()
    job.result().show(truncate=False)


def _rebuild(options: argparse.Namespace) -> None:
    rebuild(Warehouse(create_session(options.master), options.warehouse, options.name))


def _demo(options: argparse.Namespace) -> None:
    DemoData(
        create_session(options.master),
        merchant_count=options.merchants,
        customer_count=options.customers,
        payment_count=options.payments,
        seed=options.seed,
        merchant_offset=0,
        payment_types=PAYMENT_METHODS,
        status_weights=HIGH_ERROR_STATUS_WEIGHTS,
    ).write(options.data_dir)
