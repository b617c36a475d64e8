import io
import logging
import re
from collections import Counter
from dataclasses import replace
from functools import partial
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit

import pyarrow as pa
import pytest

from tests.fakes import (
    FakeOpener,
    ConcurrencyLimitedService,
    ScriptedClient,
    SpyGeocoder,
    constant_geocoder,
    with_api_key,
)
from tests.support import sort_rows, rows, scanned_tables, create_df
from thermotel import schemas
from thermotel.geocoding import web
from thermotel.geocoding.addresses import with_address_query
from thermotel.geocoding.cache import CachedGeocoder
from thermotel.geocoding.client import Candidate, Reply
from thermotel.geocoding.lookup import Geocoding
from thermotel.geocoding.service import (
    LiveService,
    RecordedService,
    warn_about_failures,
)
from thermotel.operators.hotels import repair_hotels
from thermotel.plans.enrichment import hotels_prepared
from thermotel.plans.geocoding import geocode_live_service
from thermotel.sources.countries import iso_countries
from thermotel.sources.dataset import Dataset
from thermotel.sources.scratch import split_into_chunks


def queries(spark, *addresses):
    return create_df(
        spark, [(address,) for address in addresses], "address_query STRING"
    )


def test_address_query_formatting(spark):
    cases = [
        ("DE", "Berlin", None, "Berlin, Germany"),
        ("Germany", "Berlin", None, "Berlin, GERMANY"),
        ("de", "Berlin", "1 Weg BERLIN", "Berlin, Germany"),
        ("DE", "Berlin", "7 Parkweg Berlin Germany", "7 Parkweg , Berlin, Germany"),
        ("DE", "Berlin", "7 Parkweg, Berlin, Germany", "7 Parkweg, Berlin, Germany"),
        ("DE", "Berlin", "Berliner Str Berlin", ", Berlin,er Str , Berlin,"),
        ("US", "St. Louis", "1 StX Louis", "St. Louis, United States"),
        (None, "Berlin", "1 Weg, Berlin", "1 Weg, Berlin"),
        (None, "Berlin", None, None),
        ("DE", None, "1 Weg", None),
        ("DE", "", "1 Weg", "1 Weg"),
        ("", "", None, ", "),
    ]
    hotels_df = spark.createDataFrame(
        [case[:3] for case in cases], "country STRING, city STRING, address STRING"
    )
    result_df = with_address_query(hotels_df, iso_countries(spark))
    assert rows(
        result_df.select("country", "city", "address", "address_query")
    ) == sort_rows(cases)


def test_sends_only_distinct_queries_for_hotels_with_id_and_missing_coordinate(spark):
    hotels = [
        (1, "Placed", "DE", "Bonn", None, 50.7, 7.1),
        (2, "Half", "DE", "Kiel", None, 54.3, None),
        (3, "Same query", "DE", "Kiel", None, None, None),
        (4, "No query", "DE", None, None, 1.0, None),
        (None, "No id", "DE", "Ulm", None, None, None),
    ]
    geocoder = SpyGeocoder(constant_geocoder(64.0, 110.0))
    repaired_df = repair_hotels(
        spark.createDataFrame(hotels, schemas.HOTELS_SCHEMA),
        Geocoding(geocoder, iso_countries(spark)),
    )
    assert rows(repaired_df.select("id", "latitude", "longitude")) == [
        (2, 64.0, 110.0),
        (3, 64.0, 110.0),
        (4, None, None),
    ]
    assert geocoder.asked == ["Kiel, Germany"]


def test_failed_live_lookups_are_not_fatal_or_retried(spark, tmp_path):
    outcomes = {
        "found": "ok",
        "silent": "no_answer",
        "hangs": "timeout",
        "expires": "timeout",
        "crashes": "error",
        "exits": "error",
        "refused": "error",
        "nonsense": "error",
        "empty": "empty",
        "placeless": "no_geometry",
    }
    service = LiveService(
        partial(ScriptedClient, str(tmp_path)), max_concurrent=2, timeout=2
    )
    result_df = service(queries(spark, *outcomes))
    expected = [
        (query, outcome, *((50.0, 10.0) if outcome == "ok" else (None, None)))
        for query, outcome in outcomes.items()
    ]
    assert rows(result_df) == sort_rows(expected)
    assert result_df.filter("lat IS NOT NULL").count() == 1
    sent_queries = [
        line.split()[1]
        for log in tmp_path.iterdir()
        for line in log.read_text().splitlines()
    ]
    assert sorted(sent_queries) == sorted(outcomes)


def test_live_lookups_respect_concurrency_and_rate_limits(spark, tmp_path):
    service = LiveService(
        partial(ScriptedClient, str(tmp_path)), max_concurrent=2, requests_per_second=20
    )
    assert service(queries(spark, *(f"found {n}" for n in range(20)))).count() == 20
    timestamps_per_client = [
        [float(line.split()[0]) for line in log.read_text().splitlines()]
        for log in tmp_path.iterdir()
    ]
    assert len(timestamps_per_client) == 2
    for timestamps in timestamps_per_client:
        assert timestamps[-1] - timestamps[0] >= 0.09 * (len(timestamps) - 1)


def sent(log_dir):
    return sorted(
        line.split(" ", 1)[1]
        for log in log_dir.iterdir()
        for line in log.read_text().splitlines()
    )


@pytest.mark.parametrize("max_concurrent", [1, 3])
def test_hung_request_does_not_affect_other_lookups(
    spark, tmp_path_factory, max_concurrent
):
    log_dir, slot_dir, cache_dir = (
        tmp_path_factory.mktemp(name) for name in ("logs", "slots", "store")
    )
    service = LiveService(
        partial(ConcurrencyLimitedService, str(log_dir), str(slot_dir), max_concurrent),
        max_concurrent,
        timeout=2,
    )
    cache = CachedGeocoder(spark, str(cache_dir), service, keep_failures=True)
    expected = {"hangs": "timeout"} | {f"found {n}": "ok" for n in range(999)}
    for _ in range(2):
        assert (
            dict(
                cache(queries(spark, *expected))
                .select("address_query", "outcome")
                .collect()
            )
            == expected
        )
    assert sent(log_dir) == sorted(expected)


def test_timed_out_request_terminates_before_next_starts(spark, tmp_path_factory):
    log_dir = tmp_path_factory.mktemp("logs")
    slot_dir = tmp_path_factory.mktemp("slots")
    service = LiveService(
        partial(ConcurrencyLimitedService, str(log_dir), str(slot_dir), 1),
        max_concurrent=1,
        timeout=0.3,
    )
    addresses = [f"hangs {n}" for n in range(4)]
    assert [row.outcome for row in service(queries(spark, *addresses)).collect()] == [
        "timeout"
    ] * 4
    assert sent(log_dir) == addresses


def test_client_init_error_fails_job_and_caches_nothing(spark, tmp_path):
    cache = CachedGeocoder(
        spark, str(tmp_path), LiveService(partial(int, "no client")), keep_failures=True
    )
    with pytest.raises(Exception, match="could not be opened: ValueError"):
        cache(queries(spark, "found"))
    assert cache.entries().isEmpty()


def test_empty_input_does_not_open_client(spark):
    assert LiveService(partial(int, "no client"))(queries(spark)).collect() == []


def test_chunks_scan_only_their_own_rows_and_split_evenly_again(spark):
    chunks = list(split_into_chunks(spark.range(4_000), "id", 1_000))
    assert sorted(row.id for chunk in chunks for row in chunk.collect()) == list(
        range(4_000)
    )
    for chunk in chunks:
        assert 900 < spark.read.parquet(*chunk.inputFiles()).count() < 1_100
    assert all(chunk.count() < 350 for chunk in split_into_chunks(chunks[0], "id", 280))


def test_hotels_prepared_scans_responses_once_and_hotels_once_per_branch(
    spark, odd_dir, written
):
    prepared_df = hotels_prepared(spark, odd_dir)
    scan_counts = Counter(
        table for df in (*written, prepared_df) for table in scanned_tables(df)
    )
    assert (
        scan_counts["geocoder_responses.parquet"],
        scan_counts["hotels.parquet"],
    ) == (1, 2)


def test_lookups_per_task_are_bounded(spark, tmp_path):
    service = LiveService(
        partial(ScriptedClient, str(tmp_path)), max_concurrent=2, lookups_per_task=25
    )
    assert service(queries(spark, *(f"found {n}" for n in range(200)))).count() == 200
    lookup_counts = [len(log.read_text().splitlines()) for log in tmp_path.iterdir()]
    assert sum(lookup_counts) == 200 and max(lookup_counts) < 2 * 25


def test_live_recorded_and_cached_results_match(spark, tmp_path):
    queries_df = queries(spark, "found", "refused", "empty", "half", "astray")
    live_service = LiveService(ScriptedClient)
    live_results = rows(live_service(queries_df))
    assert {("half", "no_geometry", 1.0, None), ("astray", "ok", 95.0, 2.0)} < set(
        live_results
    )
    assert (
        rows(RecordedService(live_service.replies(queries_df))(queries_df))
        == live_results
    )
    cache = CachedGeocoder(spark, str(tmp_path / "cache"), live_service)
    assert rows(cache(queries_df)) == rows(cache(queries_df)) == live_results
    assert [row.address_query for row in cache.entries().collect()] == ["found"]


def test_only_failed_lookups_pass_through_python_worker(spark, odd_dir):
    result_df = RecordedService(Dataset(spark, odd_dir).geocoder_responses)(
        queries(spark, "x")
    )
    success_plan, failure_plan = (
        result_df._jdf.queryExecution().optimizedPlan().children().apply(n).toString()
        for n in range(2)
    )
    assert not re.search("Python|Arrow", success_plan) and failure_plan.startswith(
        "MapInArrow"
    )


def test_each_failed_lookup_logs_a_warning(caplog):
    batch = pa.RecordBatch.from_pydict(
        {"address_query": ["a", "b", "c"], "outcome": ["ok", "timeout", "error"]}
    )
    with caplog.at_level(logging.WARNING):
        assert list(warn_about_failures(iter([batch]))) == [batch]
    assert caplog.messages == [
        "geocoding failed (timeout): 'b'",
        "geocoding failed (error): 'c'",
    ]


# Dummy endpoint URL and API key.
URL = "https://geocoder.invalid/json?language=en"
KEY = "not-a-real-key"


def test_web_client_encodes_request_and_parses_candidates():
    opener = FakeOpener(
        {
            "results": [
                {
                    "formatted": "Ys",
                    "confidence": 3,
                    "geometry": {"lat": 1.5, "lng": 2},
                },
                {},
            ]
        }
    )
    client = web.WebClient(URL, KEY, opener)
    assert client.lookup("Côte & Co, #1", 5) == Reply(
        200, [Candidate(1.5, 2, "Ys", 3), Candidate(None, None)]
    )
    assert parse_qs(urlsplit(opener.url).query) == {
        "language": ["en"],
        "q": ["Côte & Co, #1"],
        "key": [KEY],
    }
    assert opener.timeout == 5
    assert KEY not in repr(client)


def test_web_client_distinguishes_http_errors_from_timeouts():
    http_error = HTTPError(URL, 402, "quota", None, io.BytesIO())
    assert web.WebClient(URL, KEY, FakeOpener(http_error)).lookup("x", 5) == Reply(402)
    with pytest.raises(TimeoutError):
        web.WebClient(URL, KEY, FakeOpener(URLError(TimeoutError()))).lookup("x", 5)


def test_web_client_times_out_on_slow_response_body():
    with pytest.raises(TimeoutError):
        web.WebClient(
            URL, KEY, FakeOpener({"results": []}, seconds_per_byte=0.05)
        ).lookup("x", 0.2)


def test_web_service_runs_real_client_in_spark_tasks(spark):
    service = web.web_service(
        URL,
        make_opener=partial(
            FakeOpener, {"results": [{"geometry": {"lat": 1.5, "lng": 2}}]}
        ),
    )
    service_with_key = replace(
        service, open_client=with_api_key(KEY, service.open_client)
    )
    assert rows(service_with_key(queries(spark, "a", "b"))) == [
        ("a", "ok", 1.5, 2.0),
        ("b", "ok", 1.5, 2.0),
    ]


def test_web_client_reads_api_key_from_environment(monkeypatch):
    monkeypatch.delenv(web.API_KEY_ENV_VAR, raising=False)
    with pytest.raises(RuntimeError, match=web.API_KEY_ENV_VAR):
        web.open_web_client(URL)
    monkeypatch.setenv(web.API_KEY_ENV_VAR, KEY)
    assert web.open_web_client(URL).key == KEY


def test_live_query_calls_configured_service_or_falls_back_to_dry_run(
    spark, odd_dir, monkeypatch
):
    monkeypatch.delenv(web.URL_ENV_VAR, raising=False)
    dry_run_rows = geocode_live_service(spark, odd_dir).collect()
    assert {row.outcome for row in dry_run_rows} == {"not_sent"}

    monkeypatch.setenv(web.URL_ENV_VAR, URL)
    monkeypatch.setattr(web, "web_service", lambda url: LiveService(ScriptedClient))
    outcomes = {
        row.address_query: row.outcome
        for row in geocode_live_service(spark, odd_dir).collect()
    }
    assert set(outcomes) == {row.address_query for row in dry_run_rows}
    assert (outcomes["Oro, Quarland"], outcomes["empty list, Oro"]) == ("ok", "empty")


@pytest.mark.parametrize(
    ("keep_failures", "asked_again"), [(False, ["refused, Oro"]), (True, [])]
)
def test_cache_calls_service_only_for_cache_misses(
    spark, odd_dir, tmp_path, keep_failures, asked_again
):
    dataset = Dataset(spark, odd_dir)
    service = SpyGeocoder(RecordedService(dataset.geocoder_responses))
    cache = CachedGeocoder(
        spark, str(tmp_path / "cache"), service, keep_failures, lookups_per_commit=2
    )
    cache.seed(dataset.gazetteer)
    queries_df = queries(
        spark, "Oro, Quarland", "1 Weg", "just in time, Oro", "refused, Oro"
    )

    latitudes = dict(cache(queries_df).select("address_query", "lat").collect())
    assert latitudes == {
        "Oro, Quarland": 50.0,
        "1 Weg": 50.001,
        "just in time, Oro": 50.2,
        "refused, Oro": None,
    }
    assert sorted(service.asked) == ["1 Weg", "just in time, Oro", "refused, Oro"]

    cached_rows = rows(cache.entries())
    service.asked.clear()
    cache.seed(dataset.gazetteer)
    cache.fill(queries_df)
    assert service.asked == asked_again
    assert rows(cache.entries()) == cached_rows
