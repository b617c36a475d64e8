"""A client for forward-geocoding web services that take ``?q=<text>&key=<key>`` and return JSON.

The expected body is ``{"results": [{"formatted": ..., "confidence": ..., "geometry": {"lat": ..., "lng":
...}}, ...]}``. To support a different API, implement a class with the same two methods.
"""

import json
import os
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from typing import BinaryIO
from urllib.error import HTTPError, URLError
from urllib.parse import urlencode
from urllib.request import OpenerDirector, build_opener

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotel.geocoding.client import Candidate, Reply
from thermotel.geocoding.service import LiveService

URL_ENV_VAR = "GEOCODER_URL"
API_KEY_ENV_VAR = "GEOCODER_KEY"


@dataclass
class WebClient:
    url: str
    key: str = field(repr=False)
    opener: OpenerDirector = field(default_factory=build_opener, repr=False)

    def lookup(self, query: str, timeout: float) -> Reply:
        separator = "&" if "?" in self.url else "?"
        request_url = self.url + separator + urlencode({"q": query, "key": self.key})
        deadline = time.monotonic() + timeout
        try:
            with self.opener.open(request_url, timeout=timeout) as response:
                results = (
                    json.loads(_read_with_deadline(deadline, response)).get("results")
                    or []
                )
                return Reply(
                    response.status, [_parse_candidate(result) for result in results]
                )
        except HTTPError as http_error:
            http_error.close()
            return Reply(http_error.code)
        except URLError as error:
            if isinstance(error.reason, TimeoutError):
                raise error.reason from None
            raise

    def close(self) -> None:
        self.opener.close()


def _read_with_deadline(deadline: float, response: BinaryIO) -> bytes:
    """Read the body under an overall deadline. Socket timeouts apply per read, so they don't bound a slow response."""
    body = bytearray()
    while chunk := response.read1(1 << 16):
        if time.monotonic() > deadline:
            raise TimeoutError
        body += chunk
    return bytes(body)


def _parse_candidate(result: dict) -> Candidate:
    geometry = result.get("geometry") or {}
    return Candidate(
        geometry.get("lat"),
        geometry.get("lng"),
        result.get("formatted"),
        result.get("confidence"),
    )


def open_web_client(
    url: str, make_opener: Callable[[], OpenerDirector] = build_opener
) -> WebClient:
    """Create a client on an executor. The API key is read there, so it never appears in a plan or serialized task."""
    api_key = os.environ.get(API_KEY_ENV_VAR)
    if not api_key:
        raise RuntimeError(f"{API_KEY_ENV_VAR} is not set on this executor")
    return WebClient(url, api_key, make_opener())


def web_service(
    url: str,
    max_concurrent: int = 8,
    requests_per_second: float | None = None,
    make_opener: Callable[[], OpenerDirector] = build_opener,
) -> LiveService:
    """Create a geocoder for the service at ``url``. Every executor needs ``GEOCODER_KEY`` in its environment.

    ``make_opener`` runs in each task and can configure a proxy or certificates.
    """
    return LiveService(
        partial(open_web_client, url, make_opener), max_concurrent, requests_per_second
    )


def dry_run(queries: DataFrame) -> DataFrame:
    """Return the queries with outcome ``not_sent``, to preview a run's billable requests without sending them."""
    null_coordinate = F.lit(None).cast("double")
    return queries.withColumns(
        {"outcome": F.lit("not_sent"), "lat": null_coordinate, "lng": null_coordinate}
    )
