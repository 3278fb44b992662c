"""Executor-side HTTP client for live fetches."""

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa

# Takes a URL and a timeout in seconds; returns status and body, both None if no response was received.
Transport = Callable[[str, float], tuple[int | None, str | None]]

RESPONSE_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "cube_code": pa.string(),
        "url": pa.string(),
        "attempt": pa.int32(),
        "http_status": pa.int32(),
        "received_at": pa.timestamp("us"),
        "body": pa.string(),
    }
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Send a GET request and return its status and body, including for HTTP errors.

    This is the default transport. A timeout or connection error returns ``(None, None)``.
    """
    try:
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class Client:
    """Sends a task's requests sequentially. It never sleeps or retries, so executors don't sit idle."""

    timeout_seconds: float = 180
    transport: Transport = http_get

    def ask_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each request and yield its response as a single-row ``RESPONSE_SCHEMA`` batch.

        Input batches have the columns ``request_id``, ``cube_code``, ``url`` and ``attempt``.
        """
        for batch in batches:
            for request in batch.to_pylist():
                status, body = self.transport(request["url"], self.timeout_seconds)
                response = {
                    "http_status": status,
                    "received_at": utc_now(),
                    "body": body,
                }
                yield pa.RecordBatch.from_pylist([request | response], RESPONSE_SCHEMA)
