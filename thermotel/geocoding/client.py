"""Client interface for a geocoding service, and a wrapper that enforces a timeout and a rate limit.

A hung thread can't be killed: it would either block later lookups or leave its request open alongside them. Each
task therefore runs its client in a child process, which is killed when a lookup times out. This closes the
connection, and the next lookup starts immediately with a new client.
"""

import logging
import multiprocessing
import signal
import time
from array import array
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from multiprocessing.connection import Connection
from multiprocessing.process import BaseProcess
from typing import Protocol

log = logging.getLogger(__name__)

# Opening a client may involve authentication, so it gets a longer timeout than a lookup.
OPEN_TIMEOUT_SECONDS = 60.0
# An orphaned child process terminates itself this long after the deadline.
_ORPHAN_GRACE_SECONDS = 30.0

_OPENED = "opened"
_REPLIED = "replied"
_RAISED = "raised"
_TIMED_OUT = "timed out"


@dataclass(frozen=True)
class Candidate:
    """A candidate location returned by the service. Its coordinates may be missing."""

    lat: float | None
    lng: float | None
    formatted: str | None = None
    confidence: int | None = None


@dataclass(frozen=True)
class Reply:
    """A service response: the status code and the candidates, best match first."""

    status: int
    candidates: Sequence[Candidate] = ()


class Client(Protocol):
    """A connection to the service. Each task opens its own in a child process and runs lookups sequentially."""

    def lookup(self, query: str, timeout: float) -> Reply | None:
        """Return the response, or None if there is none. Implementations may raise any exception, hang or crash."""

    def close(self) -> None: ...


class GuardedClient:
    """Sends each query exactly once, sequentially, with at least ``min_interval`` seconds between request starts."""

    def __init__(
        self,
        open_client: Callable[[], Client],
        timeout: float,
        min_interval: float = 0.0,
    ):
        self._open_client = open_client
        self._timeout = timeout
        self._pause = min_interval
        self._child: BaseProcess | None = None
        self._pipe: Connection | None = None
        self._next_turn = time.monotonic()

    def ask(self, query: str) -> dict:
        """Look up a query and return a row of the responses table. Raises only if the client can't be opened."""
        if self._child is None or not self._child.is_alive():
            self._start()
        time.sleep(max(0.0, self._next_turn - time.monotonic()))
        start_time = time.monotonic()
        self._next_turn = start_time + self._pause
        self._pipe.send(query)
        status, payload = self._receive(self._timeout)

        row = {"address_query": query}
        latency = {
            "latency_ms": int(min(time.monotonic() - start_time, self._timeout) * 1000)
        }
        if status == _TIMED_OUT:
            return row | {"latency_ms": int(self._timeout * 1000) + 1}
        if status == _RAISED:
            log.warning("geocoding client failed with %s for %r", payload, query)
            return row | latency
        return row if payload is None else row | payload | latency

    def close(self) -> None:
        """Wait up to the timeout for a graceful shutdown, then kill the child process."""
        if self._child is not None:
            with suppress(OSError):
                self._pipe.send(None)
            self._child.join(self._timeout)
            self._end()

    def _start(self) -> None:
        self._end()
        # Fork, as Spark does for its Python workers, so that the child inherits the task's state.
        context = multiprocessing.get_context("fork")
        self._pipe, child_pipe = context.Pipe()
        self._child = context.Process(target=self._serve, args=(child_pipe,))
        self._child.start()
        child_pipe.close()
        status, reason = self._receive(OPEN_TIMEOUT_SECONDS)
        if status != _OPENED:
            self._end()
            raise RuntimeError(
                f"the geocoding client could not be opened: {reason or status}"
            )

    def _receive(self, timeout: float) -> tuple[str, dict | str | None]:
        try:
            if self._pipe.poll(timeout):
                return self._pipe.recv()
            failure = _TIMED_OUT, None
        except (EOFError, OSError):
            failure = _RAISED, "the end of its process"
        self._end()
        return failure

    def _end(self) -> None:
        if self._child is not None:
            self._child.kill()
            self._child.join()
            self._pipe.close()
            self._child = self._pipe = None

    def _serve(self, pipe: Connection) -> None:
        """Run the child process: open the client, serve lookups until shutdown, then close it."""
        self._pipe.close()
        signal.signal(signal.SIGALRM, signal.SIG_DFL)
        _set_kill_timer(OPEN_TIMEOUT_SECONDS)
        try:
            client = self._open_client()
        except Exception as error:
            pipe.send((_RAISED, f"{type(error).__name__}: {error}"))
            return
        message = _OPENED, None
        with suppress(EOFError, OSError):
            while True:
                _set_kill_timer(None)
                pipe.send(message)
                if (query := pipe.recv()) is None:
                    break
                _set_kill_timer(self._timeout)
                message = _look_up(client, query, self._timeout)
        _set_kill_timer(self._timeout)
        with suppress(Exception):
            client.close()


def _set_kill_timer(seconds: float | None) -> None:
    signal.setitimer(
        signal.ITIMER_REAL, 0 if seconds is None else seconds + _ORPHAN_GRACE_SECONDS
    )


def _look_up(
    client: Client, query: str, timeout: float
) -> tuple[str, dict | str | None]:
    try:
        reply = client.lookup(query, timeout)
        return _REPLIED, None if reply is None else _parse_reply(reply)
    except TimeoutError:
        return _TIMED_OUT, None
    except Exception as error:
        # Return only the exception type: an HTTP error message can contain the URL, and with it the API key.
        return _RAISED, type(error).__name__


def _parse_reply(reply: Reply) -> dict:
    """Convert values to the schema's types here, so that a malformed response fails one lookup, not the batch."""

    def to_int32(value: int | None) -> int | None:
        return None if value is None else array("i", [int(value)])[0]

    def candidate_to_dict(candidate: Candidate) -> dict:
        lat, lng = (
            None if value is None else float(value)
            for value in (candidate.lat, candidate.lng)
        )
        return {
            "formatted": (
                None if candidate.formatted is None else candidate.formatted.encode()
            ),
            "confidence": to_int32(candidate.confidence),
            "geometry": (
                None if lat is None and lng is None else {"lat": lat, "lng": lng}
            ),
        }

    return {
        "status": to_int32(reply.status),
        "results": [candidate_to_dict(candidate) for candidate in reply.candidates],
    }
