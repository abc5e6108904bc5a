"""Load scraped shop listings, build the price warehouse from them, and query it."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from shelfline.cleaning.cleaner import Cleaner, Step
from shelfline.cleaning.registry import Registry
from shelfline.errors import DataTestError, JobError
from shelfline.functions.redaction import redact_message
from shelfline.imputation.cache import canonical_values, compact
from shelfline.imputation.imputer import Imputer, majority_vote
from shelfline.imputation.remote import RemoteModel, get_configured_endpoints
from shelfline.imputation.replay import make_replay_predictor
from shelfline.learning.training import learned_from_examples
from shelfline.plans.backfill import backfill
from shelfline.plans.batch_load import load_listings
from shelfline.plans.file_load import load_files
from shelfline.plans.lake import Lake
from shelfline.plans.load_export import export_loads
from shelfline.plans.refresh import (
    BATCH,
    MODES,
    STREAMING,
    RefreshPipeline,
    choose_modes,
)
from shelfline.plans.reports import REPORTS
from shelfline.plans.stream_load import load_stream
from shelfline.plans.warehouse_build import KEY_COLUMNS, build_warehouse
from shelfline.quality.suite import freshness
from shelfline.session import build_session
from shelfline.settings import Clock, RunSettings
from shelfline.sources import csv_files, topic
from shelfline.sources.export import ExternalTable, export_incremental
from shelfline.streaming.runner import drain, run_until_idle
from shelfline.streaming.star import star_sink
from shelfline.warehouse import metrics
from shelfline.warehouse.staging import usable_rows

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

LOCAL_PREDICTORS = {"majority-vote": majority_vote, "word-model": learned_from_examples}
PREDICTORS = (*LOCAL_PREDICTORS, "replay", "remote")
MAX_DISPLAY_ROWS = 100


class UsageError(Exception):
    """The parsed arguments form an invalid combination."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 for a job failure and 2 for a usage error."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.command(args, Lake(build_session(), args.lake))
    except UsageError as error:
        parser.error(str(error))
    except JobError as error:
        log.error("%s", redact_message(str(error)))
        return 1
    return 0


def _load(args: Arguments, lake: Lake) -> None:
    """Clean CSV deliveries (18 raw fields and an optional listing_id) and load them into the staging table."""
    cleaner = _build_cleaner(args, lake)
    _show(
        load_listings(
            _read_deliveries(args, lake),
            lake.staging,
            cleaner,
            args.overwrite,
            args.trace,
        ).report
    )


def _load_files(args: Arguments, lake: Lake) -> None:
    """Load CSV files with arbitrary headers, rejecting files that are missing required columns."""
    files_df = _filter_by_run_date(
        csv_files.read_whole_files(lake.spark, _get_landing_path(args)), args
    )
    load_files(files_df, lake, _build_cleaner(args, lake), args.trace)
    _show(lake.rejected_files.read())


def _stream(args: Arguments, lake: Lake) -> None:
    """Stream the topic into the bronze and staging tables, resuming from the last checkpoint."""
    runner = run_until_idle if args.until_idle else drain
    _show(
        load_stream(
            _read_messages(args, lake),
            lake,
            _build_cleaner(args, lake),
            runner,
            _build_clock(args),
        )
    )


def _stream_star(args: Arguments, lake: Lake) -> None:
    """Stream the topic into the live fact table and its dimensions."""
    runner = run_until_idle if args.until_idle else drain
    runner(
        star_sink(
            _read_messages(args, lake),
            lake.folder("live_star"),
            _build_cleaner(args, lake),
        )
    )


def _backfill(args: Arguments, lake: Lake) -> None:
    """Backfill missing categories and brands in earlier loads using the current rules and prediction cache."""
    rules = Registry.read(lake.spark, args.registry).rules
    backfilled = backfill(
        lake.staging, rules, lake.prediction_cache.table.read(), args.unicode_labels
    )
    _show(
        lake.staging.read(backfilled)
        .groupBy("load_id")
        .agg(count_if("recovered").alias("recovered_rows"))
    )


def _build(args: Arguments, lake: Lake) -> None:
    """Rebuild and test the warehouse from the staging table."""
    _show(
        build_warehouse(
            lake.staging.read(), lake.folder("warehouse"), _settings(args), args.strict
        ).key_report()
    )


def _refresh(args: Arguments, lake: Lake) -> None:
    """Run batch and/or streaming ingestion, then rebuild and test the warehouse. Failed stages are retried."""
    modes = choose_modes(args.mode, args.scheduled)
    for mode in modes:
        {BATCH: _get_landing_path, STREAMING: _validate_topic_args}[mode](args)
    sources = {
        BATCH: partial(_read_deliveries, args, lake),
        STREAMING: partial(_read_messages, args, lake),
    }
    delay = timedelta(seconds=args.retry_delay)
    pipeline = RefreshPipeline(
        lake,
        _build_cleaner(args, lake),
        sources,
        retry_delay=delay,
        strict=args.strict,
        clock=_build_clock(args),
    )
    _show(pipeline.run(modes).key_report())


def _query_metrics(args: Arguments, lake: Lake) -> None:
    """Query metrics from the marts."""
    star = lake.live_star().read() if args.live else lake.star()
    _save_or_show(
        metrics.metric_query(
            star, args.metric or tuple(metrics.METRICS), args.by, args.grain
        ),
        args,
    )


def _report(args: Arguments, lake: Lake) -> None:
    """Compute a price or product report from the staging table."""
    _save_or_show(
        REPORTS[args.name](usable_rows(lake.staging.read(), _settings(args).today)),
        args,
    )


def _check_freshness(args: Arguments, lake: Lake) -> None:
    """Show sellers without a recent scrape, and fail if the entire staging table is stale."""
    freshness_df = freshness(lake.staging.read(), _settings(args).today)
    _show(freshness_df.filter("check_level = 'table' or status != 'pass'"))
    if not freshness_df.filter("check_level = 'table' and status = 'error'").isEmpty():
        raise DataTestError("freshness", "the staging table has no recent scrape")


def _compact_cache(args: Arguments, lake: Lake) -> None:
    """Compact the prediction cache, optionally appending existing predictions first."""
    if args.add:
        lake.prediction_cache.append(lake.spark.read.parquet(args.add))
    compact(lake.prediction_cache)
    _show(lake.prediction_cache.read().groupBy("target_column").count())


def _export(args: Arguments, lake: Lake) -> None:
    """Incrementally export the staging table or a warehouse table to an external database."""
    target_table = ExternalTable(args.table, args.connector, dict(args.option))
    export_incremental(
        lake.table(args.table),
        target_table,
        lake.folder("exports"),
        _settings(args).now,
        args.replace,
    )


def _export_loads(args: Arguments, lake: Lake) -> None:
    """Export seller runs missing from an external database, resuming any interrupted export."""
    target_table = ExternalTable("loads", args.connector, dict(args.option))
    loads_df = export_loads(
        lake.staging.read(),
        target_table,
        lake.folder("exports"),
        _settings(args).now,
        args.replace,
    )
    _show(loads_df.filter("rows_sent > 0"))


def _list_obsolete_versions(args: Arguments, lake: Lake) -> None:
    """List obsolete versions of all tables, one folder per line, for a retention job to delete."""
    for folder in lake.obsolete_folders():
        print(folder)


def _settings(args: Arguments) -> RunSettings:
    overrides = {
        field.name: getattr(args, field.name)
        for field in fields(RunSettings)
        if field.name in args
    }
    return RunSettings(**overrides | {"now": args.now or datetime.now(UTC)})


def _build_clock(args: Arguments) -> Clock | None:
    return None if args.now else partial(datetime.now, UTC)


def _build_cleaner(args: Arguments, lake: Lake) -> Cleaner:
    return Cleaner(
        Registry.read(lake.spark, args.registry),
        _settings(args),
        _build_imputation_step(args, lake),
    )


def _build_imputation_step(args: Arguments, lake: Lake) -> Step | None:
    if args.skip_imputation:
        return None
    if args.predictor == "replay":
        return Imputer(
            lake.prediction_cache, make_replay_predictor(lake.model_calls.read())
        )
    if args.predictor != "remote":
        return Imputer(lake.prediction_cache, LOCAL_PREDICTORS.get(args.predictor))
    if not (endpoints := get_configured_endpoints(lake.spark)):
        raise UsageError(
            "the remote predictor needs the Spark setting spark.shelfline.model.url"
        )
    choices = canonical_values(Registry.read(lake.spark, args.registry).terms)
    return Imputer(
        lake.prediction_cache,
        RemoteModel(endpoints, choices, call_log=lake.model_calls),
    )


def _get_landing_path(args: Arguments) -> str:
    if not args.landing:
        raise UsageError("loading files needs --landing")
    return args.landing


def _read_deliveries(args: Arguments, lake: Lake) -> csv_files.Deliveries:
    return csv_files.read_deliveries(
        lake.spark, _get_landing_path(args), args.run_date or ()
    )


def _filter_by_run_date(df: DataFrame, args: Arguments) -> DataFrame:
    return df.filter(col("run_date").isin(args.run_date)) if args.run_date else df


def _validate_topic_args(args: Arguments) -> None:
    if not args.message_folder and not (args.kafka and args.topic):
        raise UsageError(
            "streaming needs either --kafka and --topic, or --message-folder"
        )


def _read_messages(args: Arguments, lake: Lake) -> DataFrame:
    _validate_topic_args(args)
    if args.message_folder:
        messages_df = topic.read_message_files(
            lake.spark, args.message_folder, args.encoding, dict(args.option)
        )
    else:
        messages_df = topic.read_kafka(
            lake.spark, args.kafka, args.topic, dict(args.option)
        )
    return topic.decode(messages_df, args.encoding)


def _save_or_show(result_df: DataFrame, args: Arguments) -> None:
    if args.save:
        result_df.write.parquet(args.save)
    else:
        _show(result_df)


def _show(df: DataFrame) -> None:
    df.orderBy(*df.columns).show(MAX_DISPLAY_ROWS, truncate=False)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_option(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[Arguments, Lake], None],
        *argument_groups: Callable,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for add_arguments in (_add_run_arguments, *argument_groups):
            add_arguments(subparser)
        return subparser

    cleaning_groups = (_add_cleaning_arguments, _add_imputation_arguments)
    load_parser = add_command(
        "load", _load, *cleaning_groups, _add_landing_arguments, _add_trace_arguments
    )
    load_parser.add_argument(
        "--overwrite", action="store_true", help="replace the whole staging table"
    )
    add_command(
        "load-files",
        _load_files,
        *cleaning_groups,
        _add_landing_arguments,
        _add_trace_arguments,
    )
    for name, handler in (("stream", _stream), ("stream-star", _stream_star)):
        stream_parser = add_command(
            name,
            handler,
            *cleaning_groups,
            _add_topic_arguments,
            _add_connector_arguments,
        )
        stream_parser.add_argument(
            "--until-idle",
            action="store_true",
            help="run every 3 minutes until idle for 10",
        )
    add_command("backfill", _backfill, _add_registry_arguments)
    add_command("build", _build, _add_test_arguments)

    source_groups = (
        _add_landing_arguments,
        _add_topic_arguments,
        _add_connector_arguments,
    )
    refresh_parser = add_command(
        "refresh", _refresh, *cleaning_groups, *source_groups, _add_test_arguments
    )
    refresh_parser.add_argument(
        "--mode", action="append", choices=MODES, help="may be given twice"
    )
    refresh_parser.add_argument(
        "--scheduled",
        action="store_true",
        help="without --mode, stream rather than load files",
    )
    refresh_parser.add_argument(
        "--retry-delay", type=float, default=300, metavar="SECONDS"
    )

    metrics_parser = add_command("metrics", _query_metrics, _add_output_arguments)
    metrics_parser.add_argument(
        "--metric", action="append", choices=metrics.METRICS, help="by default all six"
    )
    metrics_parser.add_argument(
        "--by", action="append", default=[], choices=metrics.ALL_DIMENSIONS
    )
    metrics_parser.add_argument("--grain", choices=metrics.GRAINS)
    metrics_parser.add_argument(
        "--live",
        action="store_true",
        help="use the marts of stream-star, not of the last build",
    )
    add_command("report", _report, _add_output_arguments).add_argument(
        "name", choices=REPORTS
    )

    add_command("freshness", _check_freshness)
    add_command("cache", _compact_cache).add_argument(
        "--add", metavar="PARQUET", help="predictions to add first"
    )
    export_parser = add_command(
        "export", _export, _add_export_arguments, _add_connector_arguments
    )
    export_parser.add_argument("table", choices=["staging", *KEY_COLUMNS])
    add_command(
        "export-loads", _export_loads, _add_export_arguments, _add_connector_arguments
    )
    add_command("obsolete", _list_obsolete_versions)
    return parser


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--lake", required=True, metavar="FOLDER", help="where all tables are kept"
    )
    parser.add_argument(
        "--now",
        type=_parse_timestamp,
        help="a fixed time for the run (ISO, UTC) in place of the clock",
    )


def _add_registry_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--registry",
        required=True,
        metavar="FOLDER",
        help="seller profiles, taxonomy and holidays",
    )
    parser.add_argument(
        "--unicode-labels",
        action="store_true",
        help="keep Arabic in category labels and brands",
    )


def _add_cleaning_arguments(parser: argparse.ArgumentParser) -> None:
    _add_registry_arguments(parser)
    parser.add_argument(
        "--zone", default=RunSettings.zone, help="the market's time zone"
    )
    parser.add_argument(
        "--platform-seller",
        default=RunSettings.platform_seller,
        help="the delivery platform",
    )
    parser.add_argument(
        "--strict-availability",
        action="store_true",
        help="always believe words such as sold out",
    )
    parser.add_argument(
        "--keep-rows-without-key",
        action="store_true",
        help="do not collapse rows without a URL",
    )


def _add_imputation_arguments(parser: argparse.ArgumentParser) -> None:
    imputation_group = parser.add_mutually_exclusive_group()
    imputation_group.add_argument(
        "--predictor", choices=PREDICTORS, help="by default only the cache is used"
    )
    imputation_group.add_argument(
        "--skip-imputation",
        action="store_true",
        help="leave open what the rules leave open",
    )


def _add_landing_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--landing", metavar="FOLDER", help="holds seller=<name>/run_date=<day>/*.csv"
    )
    parser.add_argument(
        "--run-date",
        action="append",
        type=date.fromisoformat,
        help="load only these runs",
    )


def _add_trace_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--trace",
        action="store_true",
        help="rerun parts of a failed load to find its step and seller",
    )


def _add_topic_arguments(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
    source_group.add_argument(
        "--message-folder",
        metavar="FOLDER",
        help="Parquet files of messages, in place of Kafka",
    )
    parser.add_argument("--topic", help="the Kafka topic")
    parser.add_argument(
        "--encoding", choices=topic.ENCODINGS, default="json", help="of the payloads"
    )


def _add_export_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--connector",
        default="jdbc",
        help="the Spark data source that reaches the database",
    )
    parser.add_argument(
        "--replace",
        action="store_true",
        help="truncate the outside table and send all rows",
    )


def _add_connector_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--option",
        action="append",
        default=[],
        type=_parse_option,
        metavar="NAME=VALUE",
        help="passed to the connector",
    )


def _add_test_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail if any data test fails"
    )


def _add_output_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help=f"write all rows there instead of showing {MAX_DISPLAY_ROWS}",
    )
