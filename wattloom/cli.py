"""The command line: one command for each stage of the flow, and one for the ready-made queries."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wattloom.home import Home
from wattloom.models.registry import EXPERIMENT
from wattloom.models.settings import FULL_GRID, QUICK_GRID, SPOT_PRICE_PROBLEM
from wattloom.plans.extraction.backfill import Period, backfill
from wattloom.plans.extraction.landing import land_lists, plan_list_calls
from wattloom.plans.extraction.requests import read_metric
from wattloom.plans.features.from_responses import features_from_raw
from wattloom.plans.features.incremental import refresh_features
from wattloom.plans.loading.raw_folder import load_folder
from wattloom.plans.monitoring.accuracy import overall_error
from wattloom.plans.monitoring.pairs import chart_series
from wattloom.plans.scoring.from_database import FeatureSource, read_replay
from wattloom.plans.scoring.log import PredictionLog
from wattloom.plans.scoring.records import BATCH_SIZE
from wattloom.plans.scoring.replay import draw_replay_set, list_batches, score_batches
from wattloom.plans.scoring.serving import serve
from wattloom.plans.training.train import tune_and_log
from wattloom.queries import discover_queries
from wattloom.session import build_session
from wattloom.sources.catalog import BUILTIN_SERIES, builtin_catalog
from wattloom.sources.database import DatabaseTable, get_configured_database
from wattloom.sources.exports import replace_catalog_table, write_csv
from wattloom.sources.inputs import (
    read_table,
    read_tables,
    create_local_dataframe,
    stream_table,
)
from wattloom.sources.responses import ResponseSource, recorded
from wattloom.sources.service import HttpTransport, LiveService
from wattloom.streaming.scoring import BestRunServer

Stage = Callable[[Home, Namespace], DataFrame]


def _resolve_response_source(
    home: Home, args: Namespace
) -> tuple[ResponseSource, DataFrame]:
    """Return where responses come from, and the grids to land: for recorded ones, all of them."""
    if args.url:
        grids = create_local_dataframe(
            home.spark, ({"grid_id": n} for n in args.grids), "grid_id bigint"
        )
        return LiveService(HttpTransport(args.url), home.responses), grids
    responses = read_table(home.spark, args.recorded, "api_responses")
    return recorded(responses), responses


def _read(home: Home, args: Namespace) -> DataFrame:
    """Read any series of the catalog over a range of days, for each of the grids."""
    source = _resolve_response_source(home, args)[0]
    catalog = builtin_catalog(home.spark)
    series = (args.metric, args.variant, args.start, args.end)
    return reduce(
        DataFrame.union, (read_metric(source, catalog, n, *series) for n in args.grids)
    )


def _lists(home: Home, args: Namespace) -> DataFrame:
    """Land the six lists of every grid, and show those that have no usable response."""
    source, grids = _resolve_response_source(home, args)
    return land_lists(source(plan_list_calls(grids)), grids, home.landing).unanswered


def _backfill(home: Home, args: Namespace) -> DataFrame:
    """Land the history of the series, fetching only what is still missing."""
    source, grids = _resolve_response_source(home, args)
    period = Period(args.start_year, args.end_year, args.end_month)
    return backfill(
        source, builtin_catalog(home.spark), grids, period, home, args.datasets
    )


def _load(home: Home, _args: Namespace) -> DataFrame:
    """Load every landed dataset into a typed raw table."""
    return load_folder(home.landing, home.raw, home.unreadable_lines)


def _features(home: Home, _args: Namespace) -> DataFrame:
    """Replace the feature table from the raw tables."""
    home.features.replace(features_from_raw(home.raw))
    return home.features.read()


def _refresh(home: Home, args: Namespace) -> DataFrame:
    """Update the feature table for the days that a data folder's new readings touch."""
    readings = read_tables(
        home.spark, args.data_dir, "hourly_readings", "daily_readings"
    )
    return refresh_features(home.features, *readings, until=args.until)


def _database_source(home: Home, args: Namespace) -> FeatureSource:
    return FeatureSource(get_configured_database(home.spark), args.database_query)


def _get_prediction_log(home: Home, args: Namespace) -> PredictionLog:
    if args.log_table:
        return DatabaseTable(get_configured_database(home.spark), args.log_table)
    return home.predictions


def _train(home: Home, args: Namespace) -> DataFrame:
    """Tune and fit a model on the feature table, and log the run."""
    if args.database_query:
        table = _database_source(home, args).load(home.spark)
    else:
        table = home.features.read()
    inputs = tuple(
        c for c in table.columns if c not in (args.label, *SPOT_PRICE_PROBLEM.keys)
    )
    problem = replace(
        SPOT_PRICE_PROBLEM,
        label=args.label,
        features=inputs,
        test_share=args.test_share,
        seed=args.seed,
    )
    return tune_and_log(
        table, home.registry, QUICK_GRID if args.quick else FULL_GRID, problem
    )


def _replay(home: Home, args: Namespace) -> DataFrame:
    """Replace the replay set by a new sample of the feature table, and list its batches."""
    draw = {"share": args.share, "batch_size": args.batch_size, "seed": args.seed}
    if args.database_query:
        source = _database_source(home, args)
        source.replace_replay(home.spark, **draw)
        sample = read_replay(home.spark, source.database)
    else:
        sample = draw_replay_set(home.features.read(), **draw)
    home.replay.replace(sample)
    return list_batches(home.replay.read())


def _score(home: Home, args: Namespace) -> DataFrame:
    """Score one batch of the replay set, or all, with the best run's model."""
    replay = home.replay.read()
    return score_batches(
        replay,
        home.registry,
        _get_prediction_log(home, args),
        home.set_aside,
        args.batch,
    )


def _serve(home: Home, args: Namespace) -> DataFrame:
    """Answer a data folder's scoring requests with the best run's model."""
    requests = read_table(home.spark, args.data_dir, "scoring_requests")
    return serve(
        requests,
        home.registry.load_best(),
        _get_prediction_log(home, args),
        home.rejections,
    )


def _stream(home: Home, args: Namespace) -> DataFrame:
    """Serve a data folder's requests as they arrive with the best run, then show the rejected."""
    server = BestRunServer(home, args.experiment, _get_prediction_log(home, args))
    requests = stream_table(home.spark, args.data_dir, "scoring_requests")
    server.start(requests, args.interval).awaitTermination()
    if not home.rejections.exists():
        return create_local_dataframe(home.spark, [], "request_id bigint")
    return home.rejections.read().drop("body")


def _monitor(home: Home, args: Namespace) -> DataFrame:
    """Report RMSE and R2 of the logged predictions against the replay set's real prices."""
    report = chart_series if args.series else overall_error
    return report(home.predictions.read(), home.replay.read())


def _sql(home: Home, args: Namespace) -> DataFrame:
    """Run Spark SQL over the raw tables and features, runs, replay, predictions and others."""
    return home.sql(args.statement)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wattloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")
    commands.add_parser("metrics", help="List the series that the service offers.")

    output = ArgumentParser(add_help=False)
    target = output.add_mutually_exclusive_group()
    target.add_argument(
        "--parquet", metavar="PATH", help="write the result to a new folder"
    )
    target.add_argument(
        "--csv", metavar="PATH", help="write the result as a CSV export"
    )
    target.add_argument(
        "--catalog-table", metavar="NAME", help="replace a table of the catalog"
    )
    target.add_argument(
        "--database-table", metavar="NAME", help="replace a table over JDBC"
    )

    def stage(run: Stage) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__.strip("_"), help=run.__doc__, parents=[output]
        )
        command.add_argument(
            "home", help="the folder that holds this deployment's tables"
        )
        command.set_defaults(stage=run)
        return command

    query = commands.add_parser(
        "query", help="Run a ready-made query.", parents=[output]
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--home", help="where the query keeps its tables, if it stores any"
    )

    read = stage(_read)
    lists = stage(_lists)
    history = stage(_backfill)
    for command in (read, lists, history):
        origin = command.add_mutually_exclusive_group(required=True)
        origin.add_argument(
            "--url", help="the service's address, with {endpoint} in it"
        )
        origin.add_argument(
            "--recorded", metavar="DATA_DIR", help="use recorded responses"
        )
        command.add_argument(
            "--grids", type=int, nargs="+", default=[1], help="the grids to ask"
        )
    read.add_argument("metric")
    read.add_argument("start", type=date.fromisoformat)
    read.add_argument("end", type=date.fromisoformat)
    read.add_argument("--variant", type=int, default=0)
    history.add_argument("--start-year", type=int, required=True)
    history.add_argument("--end-year", type=int, required=True)
    history.add_argument("--end-month", type=int, default=12)
    history.add_argument("--datasets", nargs="+")

    stage(_load)
    stage(_features)
    refresh = stage(_refresh)
    refresh.add_argument("data_dir")
    refresh.add_argument(
        "--until", type=datetime.fromisoformat, help="leave later readings out"
    )

    train = stage(_train)
    train.add_argument("--label", default=SPOT_PRICE_PROBLEM.label)
    train.add_argument(
        "--test-share", type=float, default=SPOT_PRICE_PROBLEM.test_share
    )
    train.add_argument("--seed", type=int, default=SPOT_PRICE_PROBLEM.seed)
    train.add_argument(
        "--quick", action="store_true", help="try 2 settings and not 576"
    )

    replay = stage(_replay)
    replay.add_argument("--share", type=float, default=0.3)
    replay.add_argument("--batch-size", type=int, default=BATCH_SIZE)
    replay.add_argument("--seed", type=int, default=42)

    for command in (train, replay):
        command.add_argument(
            "--database-query", metavar="SQL", help="take the features over JDBC"
        )

    score = stage(_score)
    answer = stage(_serve)
    stream = stage(_stream)
    for command in (score, answer, stream):
        command.add_argument(
            "--log-table", metavar="NAME", help="log predictions over JDBC"
        )
    score.add_argument("--batch", type=int)
    answer.add_argument("data_dir")
    stream.add_argument("data_dir")
    stream.add_argument("--experiment", default=EXPERIMENT)
    stream.add_argument("--interval", help='such as "1 minute", to run until stopped')
    stage(_monitor).add_argument(
        "--series", action="store_true", help="list the pairs by date"
    )
    stage(_sql).add_argument("statement")
    return parser


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.parquet:
        result.write.parquet(args.parquet)
    elif args.csv:
        write_csv(result, args.csv)
    elif args.catalog_table:
        replace_catalog_table(result, args.catalog_table)
    elif args.database_table:
        get_configured_database(result.sparkSession).replace_table(
            result, args.database_table
        )
    else:
        result.show(truncate=40)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Without an output option, the first rows of its result are printed."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    elif args.command == "metrics":
        for metric_id, entity_kind, grain, dataset, label in BUILTIN_SERIES:
            print(
                f"{metric_id:20} {entity_kind:12} {grain:7} {label:40} {dataset or ''}"
            )
    elif args.command == "query":
        query = discover_queries()[args.name]
        stores = "home_dir" in inspect.signature(query).parameters
        options = {"home_dir": args.home} if stores else {}
        _output_result(query(spark or build_session(), args.data_dir, **options), args)
    else:
        _output_result(
            args.stage(Home(spark or build_session(), args.home), args), args
        )
