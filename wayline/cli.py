"""Command-line interface. Each command wraps a library function whose parameters become arguments and options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from wayline.functions.geo import Region
from wayline.jobs import (
    clustering,
    delay_model,
    feature_clusters,
    fire_outbreaks,
    flight_delay,
    flight_graph,
    ingest,
)
from wayline.operators.forest import ForestSettings
from wayline.plans.catalog import PLANS
from wayline.session import build_session
from wayline.sources import schemas
from wayline.sources.feeds import FEEDS
from wayline.sources.messages import register_decoder
from wayline.sources.tables import register_views
from wayline.storage import write_tables
from wayline.streaming import (
    console,
    deliveries,
    demand,
    external_store,
    offsets,
    online_centers,
    pickups,
)
from wayline.streaming.inputs import (
    DEFAULT_BATCH_SIZE,
    BatchedParquetSource,
    StreamSource,
    KafkaSource,
)
from wayline.streaming.runner import StopCondition

Reader = Callable[[SparkSession, str], DataFrame]

STREAM_TABLES: dict[str, Reader] = {
    "pickups": lambda spark, target: pickups.pickup_table(target).read(spark),
    "pickup_log": lambda spark, target: pickups.pickup_log(target).read(spark),
    "messages": lambda spark, target: pickups.decoded_messages(target).read(spark),
    "bad_messages": lambda spark, target: pickups.quarantine(target).read(spark),
    "hourly_counts": lambda spark, target: demand.hourly_counts(target).read(spark),
    "live_demand": demand.live_demand,
    "offset_gaps": offsets.offset_gaps,
    "latest_centers": online_centers.latest_centers,
    "fire_totals": lambda spark, target: deliveries.fire_totals(target).read(spark),
    "forecasts": lambda spark, target: deliveries.forecasts(target).read(spark),
    "incomplete_flights": lambda spark, target: deliveries.incomplete_flights(
        target
    ).read(spark),
    "bad_lines": lambda spark, target: deliveries.line_quarantine(target).read(spark),
    "route_delays": lambda spark, target: deliveries.route_delays(target).read(spark),
}


def run_plan(
    spark: SparkSession, plan: Reader, data_dir: str, output_folder: str = ""
) -> dict[str, DataFrame]:
    """Run a named analysis on a directory of Parquet tables."""
    return _output_result(plan(spark, data_dir), output_folder)


def run_sql(
    spark: SparkSession, statement: str, data_dir: str, output_folder: str = ""
) -> dict[str, DataFrame]:
    """Run a SQL statement on a directory of Parquet tables, with the decode_pickup function registered."""
    register_views(spark, data_dir)
    register_decoder(spark)
    return _output_result(spark.sql(statement), output_folder)


def read_stream_table(
    spark: SparkSession, table: Reader, target: str, output_folder: str = ""
) -> dict[str, DataFrame]:
    """Read the current snapshot of a table in a streaming job's target directory."""
    return _output_result(table(spark, target), output_folder)


COMMANDS: dict[str, Callable] = {
    "ingest": ingest.ingest_files,
    "check-flights": ingest.check_flight_records,
    "flight-delays": flight_delay.train_delay_classifier,
    "balance-flights": flight_delay.balance_classes,
    "flight-vectors": flight_delay.build_feature_vectors,
    "train-forest": delay_model.train_delay_forest,
    "tune-forest": delay_model.tune_delay_forest,
    "score-flights": delay_model.score_flight_files,
    "import-tuned-forest": delay_model.score_with_tuned_model,
    "flight-graph": flight_graph.report_flight_graph,
    "graph-overview": flight_graph.describe_graph,
    "cluster-fires": clustering.cluster_fires,
    "cluster-pickups": clustering.cluster_pickups,
    "cluster-columns": feature_clusters.cluster_by_columns,
    "fire-outbreaks": fire_outbreaks.catalogue_outbreaks,
    "import-centers": clustering.score_with_mllib_centers,
    "train-centers": clustering.train_pickup_model,
    "deploy-centers": clustering.deploy_centers,
    "refine-centers": clustering.refine_model,
    "assign-points": clustering.assign_points,
    "deliver-messages": ingest.deliver_messages,
    "backfill-pickups": pickups.backfill_pickups,
    "stream-pickups": pickups.upsert_pickups,
    "stream-pickup-log": pickups.append_pickups,
    "stream-to-console": console.print_pickups,
    "stream-to-store": external_store.put_pickups,
    "stream-quarantine": pickups.sort_messages,
    "stream-offsets": offsets.track_offsets,
    "stream-hourly-counts": demand.count_hourly,
    "stream-live-demand": demand.count_live_demand,
    "stream-centers": online_centers.follow_demand,
    "stream-fires": deliveries.watch_fires,
    "stream-forecasts": deliveries.score_arriving_flights,
    "stream-route-delays": deliveries.track_route_delays,
    "plan": run_plan,
    "sql": run_sql,
    "read": read_stream_table,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of each table it returns."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("wayline").setLevel(logging.INFO)
    command = args.pop("command")
    num_rows = args.pop("show")
    job = COMMANDS[command]
    if "source" in args:
        args["source"] = _build_source(
            job, args["source"], args.pop("batch_size"), args.pop("file_size")
        )
    tables = job(build_session(f"wayline {command}"), **args)
    if tables and num_rows:
        for table_name, df in tables.items():
            print(f"{table_name} ({df.schema.toDDL()})")
            df.show(num_rows, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, mapping required job parameters to positional arguments and the rest to options."""
    parser = argparse.ArgumentParser(
        prog="wayline", description="Spark jobs for flights, pickups and fires."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.split("\n")[0].replace("%", "%%"),
            description=description,
        )
        _session, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to show of each result",
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    spec = _ARGUMENT_SPECS.get(parameter.name, {})
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **spec)
    else:
        default_spec = {
            "type": type(parameter.default),
            "help": f"default: {parameter.default or 'none'}",
        }
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            **(spec or default_spec),
        )
    if parameter.name == "source":
        parser.add_argument(
            "--batch-size",
            type=int,
            default=DEFAULT_BATCH_SIZE,
            help="most rows in a batch",
        )
        parser.add_argument(
            "--file-size",
            type=int,
            default=DEFAULT_BATCH_SIZE,
            help="most rows in an arriving file",
        )


def _output_result(df: DataFrame, output_folder: str) -> dict[str, DataFrame]:
    return (
        write_tables({"result": df}, output_folder) if output_folder else {"result": df}
    )


def _build_source(
    job: Callable, location: str, batch_size: int, file_size: int
) -> StreamSource:
    if job is deliveries.track_route_delays:
        return BatchedParquetSource(location, batch_size, file_size, schemas.FLIGHT)
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaSource(url.netloc, url.path.strip("/"), batch_size)
    return BatchedParquetSource(location, batch_size, file_size)


def _build_store_factory(location: str) -> Callable[[], external_store.CellStore]:
    url = urlsplit(location)
    if url.scheme != "hbase":
        raise argparse.ArgumentTypeError("write the store as hbase://HOST/TABLE")
    return partial(external_store.HBaseStore, url.hostname, url.path.strip("/"))


def _choice_argument(choices: dict[str, object]) -> dict:
    def parse_choice(name: str) -> object:
        if name not in choices:
            raise argparse.ArgumentTypeError(f"choose one of {', '.join(choices)}")
        return choices[name]

    return {"type": parse_choice, "help": f"one of {', '.join(choices)}"}


def _parse_point(text: str) -> tuple[float, float]:
    lat, lon = map(float, text.split(","))
    return lat, lon


def _parse_region(text: str) -> Region:
    return Region(*map(float, text.split(",")))


def _parse_learning_settings(text: str) -> online_centers.LearningConfig:
    return online_centers.LearningConfig(*map(float, text.split(",")))


def _parse_forest_settings(text: str) -> ForestSettings:
    max_bins, max_depth, num_trees, impurity = text.split(",")
    return ForestSettings(int(max_bins), int(max_depth), int(num_trees), impurity)


# ``add_argument`` settings for parameters that are not plain strings or numbers.
_ARGUMENT_SPECS = {
    "feed": _choice_argument(FEEDS),
    "plan": _choice_argument(PLANS),
    "table": _choice_argument(STREAM_TABLES),
    "until": _choice_argument(
        {condition.value: condition for condition in StopCondition}
    ),
    "source": {
        "help": "a folder in which Parquet files arrive, or for messages kafka://SERVERS/TOPIC"
    },
    "connect": {
        "type": _build_store_factory,
        "metavar": "store",
        "help": "hbase://HOST/TABLE",
    },
    "columns": {"nargs": "+", "metavar": "column"},
    "lookups": {"type": _parse_point, "nargs": "+", "metavar": "LAT,LON"},
    "region": {"type": _parse_region, "metavar": "SOUTH,NORTH,WEST,EAST"},
    "rush_clusters": {"type": int, "nargs": "+", "metavar": "CID"},
    "learning": {
        "type": _parse_learning_settings,
        "metavar": "START_WEIGHT,HALF_LIFE,REACH",
    },
    "settings": {
        "type": _parse_forest_settings,
        "metavar": "BINS,DEPTH,TREES,IMPURITY",
    },
    "grid": {
        "type": _parse_forest_settings,
        "nargs": "+",
        "metavar": "BINS,DEPTH,TREES,IMPURITY",
    },
}
