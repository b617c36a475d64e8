"""Command-line interface with one subcommand per job. Each starts a Spark session and stops it, even on failure."""

import argparse
import datetime as dt
import logging
import pkgutil
from collections.abc import Sequence

from pyspark.sql import SparkSession

from thermotel import schemas
from thermotel.functions.geohash import CELLS, Grid
from thermotel.geocoding.cache import CachedGeocoder
from thermotel.geocoding.gazetteer import FuzzyGazetteer, Gazetteer
from thermotel.geocoding.lookup import Geocoder, Geocoding
from thermotel.geocoding.service import LiveService, RecordedService
from thermotel.geocoding.web import API_KEY_ENV_VAR, web_service
from thermotel.jobs.compaction import TARGET_FILE_BYTES, compact
from thermotel.jobs.enrichment import run_enrichment, run_period
from thermotel.jobs.geojson import export_geojson
from thermotel.jobs.master import write_master_catalog
from thermotel.jobs.nightly import NightlyLoad
from thermotel.jobs.quarantine import quarantine_hotel_lines, quarantine_weather
from thermotel.jobs.resumable import run_resumable
from thermotel.operators.history import catalog_history
from thermotel.operators.run_diff import run_diff
from thermotel.plans import get_all_queries
from thermotel.session import own_session
from thermotel.sources.countries import iso_countries
from thermotel.sources.hotel_csv import read_hotel_lines, read_hotels_csv
from thermotel.sources.results import read_result
from thermotel.sources.weather import read_weather
from thermotel.stores.enriched import EnrichedStore
from thermotel.streaming import hotels as hotel_streams
from thermotel.streaming import monitoring
from thermotel.streaming import weather as weather_streams
from thermotel.streaming.base import ParquetStreamSource, StreamJob

log = logging.getLogger(__name__)
Arguments = argparse.Namespace

_FEED_STREAMS = {
    "ingest": weather_streams.WeatherIngest,
    "daily": weather_streams.DailyWeatherStream,
    "latest": weather_streams.LatestTemperature,
    "health": monitoring.FeedHealth,
    "outages": monitoring.SiteOutages,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("thermotel").setLevel(logging.INFO)
    with own_session(f"thermotel {args.command}") as spark:
        args.run(spark, args)


def _cmd_enrich(spark: SparkSession, given: Arguments) -> None:
    geocoding = _build_geocoding(spark, given)
    run_enrichment(
        spark,
        given.hotels,
        given.weather,
        given.output,
        geocoding,
        given.overwrite,
        Grid(given.precision),
    )


def _cmd_period(spark: SparkSession, given: Arguments) -> None:
    hotels = read_hotels_csv(spark, given.hotels)
    run_period(
        hotels,
        given.weather,
        given.output,
        given.first,
        given.last,
        _build_geocoding(spark, given),
    )


def _cmd_resume(spark: SparkSession, given: Arguments) -> None:
    hotels = read_hotels_csv(spark, given.hotels)
    weather = read_weather(spark, given.weather)
    is_complete = run_resumable(
        hotels, weather, given.output, _build_geocoding(spark, given), share=given.share
    )
    log.info(
        "the output is %s",
        "complete" if is_complete else "not complete yet; run the same command again",
    )


def _cmd_store_load(spark: SparkSession, given: Arguments) -> None:
    hotels = read_hotels_csv(spark, given.hotels)
    weather = read_weather(spark, given.weather)
    EnrichedStore(spark, given.store).load(
        hotels, _build_geocoding(spark, given), weather
    )


def _cmd_store_readings(spark: SparkSession, given: Arguments) -> None:
    feed = spark.read.schema(schemas.WEATHER_FEED_SCHEMA).parquet(given.feed)
    EnrichedStore(spark, given.store).add_readings(feed, given.batch)


def _cmd_store_changes(spark: SparkSession, given: Arguments) -> None:
    changes = spark.read.schema(schemas.HOTEL_CHANGES_SCHEMA).parquet(given.changes)
    EnrichedStore(spark, given.store).apply_hotel_changes(
        changes, _build_geocoding(spark, given)
    )


def _cmd_nightly(spark: SparkSession, given: Arguments) -> None:
    applied_batches = NightlyLoad(
        spark, given.store, given.inbox, _build_geocoding(spark, given)
    ).run()
    log.info("%d deliveries were applied", len(applied_batches))


def _cmd_compact(spark: SparkSession, given: Arguments) -> None:
    compacted_partitions = compact(
        spark, given.weather, given.target_mib << 20, share=given.share
    )
    log.info("%d partitions were rewritten", len(compacted_partitions))


def _cmd_diff(spark: SparkSession, given: Arguments) -> None:
    run_diff(
        read_result(spark, given.old), read_result(spark, given.new)
    ).write.parquet(given.output)
    change_counts = dict(
        spark.read.parquet(given.output).groupBy("change").count().collect()
    )
    log.info("changed hotel-days: %s", change_counts or "none")


def _cmd_export(spark: SparkSession, given: Arguments) -> None:
    export_geojson(spark, given.result, given.output)


def _cmd_history(spark: SparkSession, given: Arguments) -> None:
    changes = spark.read.schema(schemas.HOTEL_CHANGES_SCHEMA).parquet(given.changes)
    catalog_history(read_hotels_csv(spark, given.hotels), changes).write.parquet(
        given.output
    )


def _cmd_master(spark: SparkSession, given: Arguments) -> None:
    hotels = read_hotels_csv(spark, given.hotels)
    write_master_catalog(
        hotels,
        given.output,
        given.ids,
        given.quarantine,
        _build_geocoding(spark, given),
    )


def _cmd_check_hotels(spark: SparkSession, given: Arguments) -> None:
    rejected = quarantine_hotel_lines(
        read_hotel_lines(spark, given.hotels), given.output, given.quarantine
    )
    log.info("%d lines were set aside", rejected.count())


def _cmd_check_weather(spark: SparkSession, given: Arguments) -> None:
    rejected = quarantine_weather(
        read_weather(spark, given.weather), given.output, given.quarantine
    )
    log.info("%d readings were set aside", rejected.count())


def _cmd_stream(spark: SparkSession, given: Arguments) -> None:
    schema_by_arg = {
        "changes": schemas.HOTEL_CHANGES_SCHEMA,
        "feed": schemas.WEATHER_FEED_SCHEMA,
    }
    sources = [
        ParquetStreamSource(spark, vars(given)[name], schema)
        for name, schema in schema_by_arg.items()
        if name in given
    ]
    streams = [source.stream(given.files_per_batch) for source in sources]
    _build_stream_job(spark, given).start(
        *streams, every=given.every
    ).awaitTermination()


def _build_stream_job(spark: SparkSession, given: Arguments) -> StreamJob:
    if given.job in _FEED_STREAMS:
        return _FEED_STREAMS[given.job](spark, given.store)
    if given.job == "listings":
        return hotel_streams.NewListingWeather(spark, given.store)
    if given.job == "geocode":
        return hotel_streams.HotelGeocodeStream(
            spark, given.store, _build_geocoding(spark, given)
        )
    hotels = read_hotels_csv(spark, given.hotels)
    if given.job == "frost":
        return hotel_streams.FrostAlerts(spark, given.store, hotels)
    return hotel_streams.HotelWeatherStream(
        spark, given.store, hotels, _build_geocoding(spark, given)
    )


def _cmd_query(spark: SparkSession, given: Arguments) -> None:
    result = get_all_queries()[given.name](spark, given.tables)
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show()


def _build_geocoding(spark: SparkSession, given: Arguments) -> Geocoding:
    geocoder = _build_geocoder(spark, given)
    if given.cache:
        geocoder = CachedGeocoder(spark, given.cache, geocoder)
    return Geocoding(
        geocoder,
        (
            spark.read.parquet(given.countries)
            if given.countries
            else iso_countries(spark)
        ),
    )


def _build_geocoder(spark: SparkSession, given: Arguments) -> Geocoder:
    if given.service_url:
        return web_service(
            given.service_url, given.max_concurrent, given.requests_per_second
        )
    if given.client:
        return LiveService(
            pkgutil.resolve_name(given.client),
            given.max_concurrent,
            given.requests_per_second,
        )
    if given.responses:
        return RecordedService(spark.read.parquet(given.responses))
    if given.gazetteer:
        return Gazetteer(spark.read.parquet(given.gazetteer))
    return FuzzyGazetteer(spark.read.parquet(given.fuzzy_gazetteer))


_PATH_ARG_HELP = {
    "hotels": "hotel CSV files",
    "weather": "weather Parquet",
    "feed": "Parquet files of weather messages",
    "changes": "Parquet files of hotel changes",
    "output": "where to write the result",
    "quarantine": "where to write the rejected rows",
    "store": "the folder that holds the stored tables",
    "inbox": "the folder in which hotel_changes/<name> and weather_feed/<name> arrive",
    "result": "a written result",
    "old": "the published result",
    "new": "the result that is to replace it",
    "ids": "where to write each id with its master id",
    "tables": "a folder of <table>.parquet",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="thermotel", description="Attach daily temperatures to hotels."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        subparsers,
        name: str,
        handler,
        summary: str,
        path_args: str,
        needs_geocoding: bool = False,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for arg in path_args.split():
            subparser.add_argument(
                f"--{arg}", required=True, metavar="PATH", help=_PATH_ARG_HELP[arg]
            )
        if needs_geocoding:
            _add_geocoding_options(subparser)
        return subparser

    io_args = "hotels weather output"
    enrich = add_command(
        commands,
        "enrich",
        _cmd_enrich,
        "run the whole job, files to files",
        io_args,
        True,
    )
    enrich.add_argument(
        "--overwrite",
        action="store_true",
        help="replace an existing output instead of failing",
    )
    enrich.add_argument(
        "--precision",
        type=int,
        default=CELLS.precision,
        help="geohash length to join on",
    )
    period = add_command(
        commands,
        "period",
        _cmd_period,
        "load or backfill a range of dates",
        io_args,
        True,
    )
    for bound in ("first", "last"):
        period.add_argument(
            f"--{bound}",
            required=True,
            type=dt.date.fromisoformat,
            metavar="YYYY-MM-DD",
        )
    resume = add_command(
        commands,
        "resume",
        _cmd_resume,
        "run the job so that it can continue after a stop",
        io_args,
        True,
    )
    resume.add_argument(
        "--share",
        type=float,
        default=1.0,
        help="stop after this part of all partitions",
    )

    add_command(
        commands,
        "store-load",
        _cmd_store_load,
        "write a result that can be updated",
        "hotels weather store",
        True,
    )
    readings = add_command(
        commands,
        "store-readings",
        _cmd_store_readings,
        "add late readings to it",
        "feed store",
    )
    readings.add_argument(
        "--batch",
        required=True,
        help="names this delivery; reuse it only to repeat a failed run",
    )
    add_command(
        commands,
        "store-changes",
        _cmd_store_changes,
        "apply hotel changes to it",
        "changes store",
        True,
    )
    add_command(
        commands,
        "nightly",
        _cmd_nightly,
        "apply all new deliveries of both kinds to it",
        "inbox store",
        True,
    )

    compaction = add_command(
        commands,
        "compact",
        _cmd_compact,
        "merge the small files in date folders",
        "weather",
    )
    compaction.add_argument(
        "--target-mib",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="the size of file to aim for",
    )
    compaction.add_argument(
        "--share",
        type=float,
        default=1.0,
        help="stop after this part of the crowded partitions",
    )
    add_command(
        commands,
        "diff",
        _cmd_diff,
        "list the hotel-days that differ between two results",
        "old new output",
    )
    add_command(
        commands,
        "export",
        _cmd_export,
        "write a result as GeoJSON, one feature per line",
        "result output",
    )
    add_command(
        commands,
        "history",
        _cmd_history,
        "write every version of every hotel",
        "hotels changes output",
    )
    add_command(
        commands,
        "master",
        _cmd_master,
        "write one record per real hotel",
        "hotels output ids quarantine",
        True,
    )

    add_command(
        commands,
        "check-hotels",
        _cmd_check_hotels,
        "load valid hotel lines",
        "hotels output quarantine",
    )
    add_command(
        commands,
        "check-weather",
        _cmd_check_weather,
        "load valid readings",
        "weather output quarantine",
    )

    jobs = commands.add_parser("stream", help="run a streaming job").add_subparsers(
        dest="job", required=True
    )
    for job in (
        add_command(
            jobs, "ingest", _cmd_stream, "store each valid message once", "feed store"
        ),
        add_command(jobs, "daily", _cmd_stream, "keep daily cell means", "feed store"),
        add_command(
            jobs,
            "latest",
            _cmd_stream,
            "keep each cell's latest temperature",
            "feed store",
        ),
        add_command(
            jobs, "health", _cmd_stream, "count the feed per hour", "feed store"
        ),
        add_command(jobs, "outages", _cmd_stream, "track silent sites", "feed store"),
        add_command(
            jobs,
            "enrich",
            _cmd_stream,
            "run the enrichment continuously",
            "hotels feed store",
            True,
        ),
        add_command(
            jobs, "geocode", _cmd_stream, "geocode hotel changes", "changes store", True
        ),
        add_command(
            jobs, "frost", _cmd_stream, "keep frost alerts", "hotels feed store"
        ),
        add_command(
            jobs,
            "listings",
            _cmd_stream,
            "give listings their first day's weather",
            "changes feed store",
        ),
    ):
        job.add_argument(
            "--files-per-batch",
            type=int,
            default=1_000,
            help="cut a backlog into batches of this size",
        )
        job.add_argument(
            "--every",
            metavar="INTERVAL",
            help='keep running, say "1 minute"; default: catch up and stop',
        )

    query = add_command(
        commands, "query", _cmd_query, "run a ready-made query", "tables"
    )
    query.add_argument(
        "name",
        choices=sorted(get_all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--output",
        metavar="PATH",
        help="write Parquet here instead of showing the first rows",
    )
    return parser


def _add_geocoding_options(parser: argparse.ArgumentParser) -> None:
    options = parser.add_argument_group("geocoding")
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--service-url",
        metavar="URL",
        help=f"a web service; executors need {API_KEY_ENV_VAR}",
    )
    source.add_argument(
        "--client", metavar="MODULE:CALLABLE", help="opens your own service client"
    )
    source.add_argument(
        "--responses", metavar="PATH", help="a service's recorded replies"
    )
    source.add_argument(
        "--gazetteer", metavar="PATH", help="a lookup table, matched exactly"
    )
    source.add_argument(
        "--fuzzy-gazetteer",
        metavar="PATH",
        help="a lookup table, matched despite one typing error",
    )
    options.add_argument(
        "--cache",
        metavar="PATH",
        help="keep answers here and ask only for new addresses",
    )
    options.add_argument(
        "--countries",
        metavar="PATH",
        help="country codes and names; default: ISO 3166 in English",
    )
    options.add_argument(
        "--max-concurrent",
        type=int,
        default=8,
        metavar="N",
        help="requests at a time (default: 8)",
    )
    options.add_argument(
        "--requests-per-second",
        type=float,
        metavar="N",
        help="a limit for the whole cluster",
    )
