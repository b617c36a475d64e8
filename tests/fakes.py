"""Test doubles for a geocoding service."""

import fcntl
import io
import json
import os
import sys
import time
import uuid
from dataclasses import dataclass, field
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotel.geocoding.client import Candidate, Reply
from thermotel.geocoding.lookup import Geocoder
from thermotel.geocoding.web import API_KEY_ENV_VAR

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def constant_geocoder(lat: float, lng: float) -> Geocoder:
    return lambda queries: queries.withColumns(
        {"outcome": F.lit("ok"), "lat": F.lit(lat), "lng": F.lit(lng)}
    )


@dataclass
class SpyGeocoder:
    """Geocoder that records every query before delegating to the wrapped geocoder."""

    geocoder: Geocoder
    asked: list[str] = field(default_factory=list)

    def __call__(self, queries: DataFrame) -> DataFrame:
        self.asked += [row.address_query for row in queries.collect()]
        return self.geocoder(queries)


class ScriptedClient:
    """Fake client whose behaviour is selected by the query's first word. Logs lookups to a per-instance file."""

    def __init__(self, log_dir: str | None = None):
        self.log = Path(log_dir, uuid.uuid4().hex) if log_dir else None

    def lookup(self, query: str, timeout: float) -> Reply | None:
        if self.log:
            with self.log.open("a") as log_file:
                log_file.write(f"{time.time()} {query}\n")
        match query.split()[0]:
            case "silent":
                return None
            case "hangs":
                time.sleep(3_600)
            case "exits":
                os._exit(1)
            case "expires":
                raise TimeoutError
            case "crashes":
                raise ConnectionResetError
            case "refused":
                return Reply(429, [Candidate(1.0, 2.0)])
            case "empty":
                return Reply(200)
            case "placeless":
                return Reply(200, [Candidate(None, None), Candidate(1.0, 2.0)])
            case "half":
                return Reply(200, [Candidate(1.0, None)])
            case "astray":
                return Reply(200, [Candidate(95.0, 2.0)])
            case "nonsense":
                return Reply(200, [Candidate("north", 2.0)])
        return Reply(
            200, [Candidate(50.0, 10.0, "Oro, Quarland", 9), Candidate(1.0, 2.0)]
        )

    def close(self) -> None:
        pass


class ConcurrencyLimitedService(ScriptedClient):
    """Returns HTTP 429 while ``slots`` requests are in flight. As with sockets, the OS frees a dead process's slot."""

    def __init__(self, log_dir: str, lock_dir: str, slots: int):
        super().__init__(log_dir)
        self.slots = [Path(lock_dir, str(slot)) for slot in range(slots)]

    def lookup(self, query: str, timeout: float) -> Reply | None:
        for path in self.slots * 20:
            with path.open("w") as lock_file:
                try:
                    fcntl.flock(lock_file, fcntl.LOCK_EX | fcntl.LOCK_NB)
                except BlockingIOError:
                    continue
                return super().lookup(query, timeout)
        return Reply(429)


@dataclass
class FakeOpener:
    """URL opener that returns a fixed JSON body, throttled to ``seconds_per_byte``, or raises a fixed exception."""

    answer: dict | Exception
    seconds_per_byte: float = 0.0

    def open(self, url: str, timeout: float) -> io.BytesIO:
        self.url, self.timeout = url, timeout
        if isinstance(self.answer, Exception):
            raise self.answer
        response = io.BytesIO(json.dumps(self.answer).encode())
        response.status = 200
        response.read1 = lambda size: time.sleep(
            self.seconds_per_byte
        ) or response.read(1)
        return response

    def close(self) -> None:
        pass


def with_api_key(api_key: str, client_factory):
    """Wrap a client factory to set the API key inside the task, simulating an executor's environment."""

    def create_client():
        os.environ[API_KEY_ENV_VAR] = api_key
        return client_factory()

    return create_client
