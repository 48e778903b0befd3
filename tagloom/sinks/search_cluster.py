"""HTTP sink for search clusters that support the standard bulk API."""

import http.client
import json
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass, field
from queue import Empty, LifoQueue
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame

from tagloom.scratch import materialize
from tagloom.sinks.index_requests import BULK_ENDPOINT, DeliveryError
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_THROTTLED_STATUS = 429
_UNAVAILABLE_STATUSES = (502, 503, 504)
_CONNECTION_TYPES = {
    "http": http.client.HTTPConnection,
    "https": http.client.HTTPSConnection,
}


@dataclass(frozen=True)
class HttpSettings:
    """Connection and retry settings for one HTTP client. Durations are in seconds.

    ``headers`` are sent with every request, e.g. for authorisation. ``connection_type`` overrides
    the default connection class, e.g. for a proxy or a private certificate authority.
    """

    url: str
    max_connections: int = 20
    connect_timeout: float = 10.0
    read_timeout: float = 10.0
    attempts: int = 5
    first_pause: float = 0.5
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    connection_type: Callable[..., http.client.HTTPConnection] | None = None

    def __post_init__(self) -> None:
        parsed_url = urlsplit(self.url)
        if parsed_url.scheme not in _CONNECTION_TYPES or not parsed_url.hostname:
            raise ValueError("the cluster's address must be an http or https URL")
        if self.max_connections < 1 or self.attempts < 1:
            raise ValueError("a client needs at least one connection and one attempt")


class SearchCluster:
    """A destination that sends requests from the executors, using one HTTP client per task.

    Spark retries the tasks of a lost executor, so delivery is at least once: documents with an id
    are overwritten, while those without may be duplicated. ``max_clients`` limits concurrency to
    protect a search cluster that is much smaller than the Spark cluster.
    """

    def __init__(self, settings: HttpSettings, max_clients: int | None = None):
        self.settings = settings
        self.location = settings.url
        self.max_clients = max_clients

    def send(self, requests: DataFrame) -> DataFrame:
        """POST the requests and return ``path`` and ``n_documents`` for each."""
        settings = self.settings

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(HttpClient(settings)) as client:
                for batch in batches:
                    counts = pa.array(client.deliver_all(batch.to_pylist()), pa.int64())
                    yield pa.record_batch(
                        {"path": batch["path"], "n_documents": counts}
                    )

        if self.max_clients:
            # A retried task may batch its documents differently, so requests are never shuffled.
            requests = materialize(requests).coalesce(self.max_clients)
        return materialize(
            requests.mapInArrow(send_partition, "path string, n_documents bigint")
        )


class HttpClient:
    """Sends requests concurrently over a bounded pool of keep-alive connections."""

    def __init__(self, settings: HttpSettings):
        self._settings = settings
        self._address = urlsplit(settings.url)
        self._idle = LifoQueue()
        self._senders = ThreadPoolExecutor(settings.max_connections)

    def deliver_all(self, requests: list[dict]) -> list[int]:
        """Send the requests and return their document counts. Raise on the first rejection."""
        return list(
            self._senders.map(lambda request: self._deliver(**request), requests)
        )

    def close(self) -> None:
        """Cancel pending requests and close all connections."""
        self._senders.shutdown(cancel_futures=True)
        while not self._idle.empty():
            self._idle.get().close()

    def _deliver(
        self, path: str, body: str, labels: list[str], repeatable: bool
    ) -> int:
        """Send a request, retrying on throttling and, only if idempotent, on an unknown outcome."""
        n_documents = len(labels)
        for attempt in range(self._settings.attempts):
            if attempt:
                time.sleep(self._settings.first_pause * 2 ** (attempt - 1))
            status, response = self._post(path, body)
            if status == _THROTTLED_STATUS or (
                repeatable and status in (None, *_UNAVAILABLE_STATUSES)
            ):
                continue
            if status is None or status >= 300:
                break
            if not path.endswith(BULK_ENDPOINT):
                return n_documents
            body, labels = _get_throttled_items(body, labels, json.loads(response))
            if not labels:
                return n_documents
        raise DeliveryError(
            f"{path} failed for document {labels[0]}: {status} {response[:500]}"
        )

    def _post(self, path: str, body: str) -> tuple[int | None, str]:
        """POST once and return the status and body, or None and the error if transport fails."""
        mime_type = (
            "application/x-ndjson"
            if path.endswith(BULK_ENDPOINT)
            else "application/json"
        )
        headers = {"Content-Type": mime_type, **self._settings.headers}
        connection = self._take_connection()
        try:
            if connection.sock is None:
                connection.connect()
                connection.sock.settimeout(self._settings.read_timeout)
            target = self._address.path.rstrip("/") + path
            connection.request("POST", target, body.encode(), headers)
            response = connection.getresponse()
            return response.status, response.read().decode(errors="replace")
        except (OSError, http.client.HTTPException) as error:
            connection.close()
            return None, repr(error)
        finally:
            self._idle.put(connection)

    def _take_connection(self) -> http.client.HTTPConnection:
        try:
            return self._idle.get_nowait()
        except Empty:
            factory = (
                self._settings.connection_type
                or _CONNECTION_TYPES[self._address.scheme]
            )
            timeout = self._settings.connect_timeout
            return factory(self._address.hostname, self._address.port, timeout=timeout)


def _get_throttled_items(
    body: str, labels: list[str], response: dict
) -> tuple[str, list[str]]:
    """Return the body and labels of the throttled items to retry. Raise on any other item error."""
    if not response.get("errors"):
        return "", []
    lines, retry_indices = body.split("\n"), []
    for i, (label, item) in enumerate(zip(labels, response["items"], strict=True)):
        result = item["index"]
        if result["status"] == _THROTTLED_STATUS:
            retry_indices.append(i)
        elif result["status"] >= 300:
            raise DeliveryError(f"document {label} was rejected: {result.get('error')}")
    entries = [f"{lines[2 * i]}\n{lines[2 * i + 1]}\n" for i in retry_indices]
    return "".join(entries), [labels[i] for i in retry_indices]
