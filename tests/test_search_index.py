"""Tests for index requests, bulk files and delivery. The HTTP client uses an in-memory socket.

The hostname, token and malformed documents are synthetic test data.
"""

import http.client
import io
import json
import threading
import uuid
from contextlib import closing
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from tagloom.jobs import publishing
from tagloom.jobs.scoring import write_score_documents
from tagloom.operators.index_queue import count_field_types, with_index_status
from tagloom.plans.search_index import search_cluster_delivery
from tagloom.sinks import bulk_files
from tagloom.sinks.folder_index import FolderIndex
from tagloom.sinks.index_requests import DeliveryError, build_bulk_requests
from tagloom.sinks.output_table import OutputTable
from tagloom.sinks.search_cluster import HttpClient, HttpSettings, SearchCluster
from tagloom.sources.tables import InputTables
from tagloom.workers import register_pickle_by_value
from tests.support import assert_rows_equal, make_df, rows_of

register_pickle_by_value(__name__)

DOCUMENTS = [("1", "k1", '{"v":1}'), ("2", None, '{"v":2}'), ("3", "k3", '{"v":\r\n3}')]
ENTRIES = [
    '{"index":{"_index":"ip_tag","_id":"k1"}}\n{"v":1}\n',
    '{"index":{"_index":"ip_tag"}}\n{"v":2}\n',
    '{"index":{"_index":"ip_tag","_id":"k3"}}\n{"v":  3}\n',
]
SUCCESS_RESPONSE = (200, {"errors": False})


class FakeSocket:
    """In-memory socket that buffers a request and returns ``handler``'s response in two chunks."""

    def __init__(self, handler, connection):
        self.answer = handler
        self.connection = connection
        self.received = b""
        self.settimeout = connection.timeouts.append

    def sendall(self, data):
        self.received += data

    def makefile(self, mode):
        request, self.received = io.BytesIO(self.received), b""
        method, path, _ = request.readline().decode().split()
        headers = http.client.parse_headers(request)
        body = request.read(int(headers["Content-Length"])).decode()
        status, content = self.answer(
            SimpleNamespace(
                method=method,
                path=path,
                body=body,
                headers=headers,
                connection=self.connection,
            )
        )
        text = json.dumps(content)
        chunks = "".join(
            f"{len(part):x}\r\n{part}\r\n" for part in (text[:1], text[1:], "")
        )
        head = f"HTTP/1.1 {status} Reason\r\nTransfer-Encoding: chunked\r\n\r\n"
        return io.BytesIO((head + chunks).encode())

    def close(self):
        pass


class FakeConnection(http.client.HTTPConnection):
    """Standard ``HTTPConnection`` backed by a ``FakeSocket``."""

    def __init__(self, handler, host, port, timeout):
        super().__init__(host, port, timeout)
        self.answer, self.timeouts = handler, [timeout]

    def connect(self):
        self.sock = FakeSocket(self.answer, self)


def make_http_settings(handler, **options):
    connection_factory = partial(FakeConnection, handler)
    url = "http://search.example:9200/base/"
    return HttpSettings(
        url, first_pause=0, connection_type=connection_factory, **options
    )


def make_bulk_request(repeatable=True):
    body, labels = "".join(ENTRIES), ["1", "2", "3"]
    return {
        "path": "/ip_tag/_bulk",
        "body": body,
        "labels": labels,
        "repeatable": repeatable,
    }


def make_bulk_error_response(*statuses):
    items = [{"index": {"status": status, "error": "a reason"}} for status in statuses]
    return 200, {"errors": True, "items": items}


class ScriptedResponder:
    """Record requests and return canned responses in order, raising any that are exceptions."""

    def __init__(self, *responses):
        self.replies, self.requests = responses, []

    def __call__(self, request):
        self.requests.append(request)
        response = self.replies[len(self.requests) - 1]
        if isinstance(response, Exception):
            raise response
        return response

    def deliver(self, request, **options):
        with closing(HttpClient(make_http_settings(self, **options))) as client:
            return client.deliver_all([request])


@pytest.fixture
def documents(spark):
    return make_df(
        spark, DOCUMENTS, "label string, doc_id string, doc string"
    ).coalesce(1)


@pytest.fixture
def tables(spark, awkward_dir):
    return InputTables(spark, awkward_dir)


@pytest.mark.parametrize(
    ("limits", "sizes"),
    [
        ({}, [3]),
        ({"max_documents": 2}, [2, 1]),
        ({"max_bytes": len(ENTRIES[0] + ENTRIES[1])}, [2, 1]),
        ({"max_bytes": 1}, [1, 1, 1]),
    ],
)
def test_bulk_requests_respect_size_limits(documents, limits, sizes):
    requests = build_bulk_requests(documents, **limits).collect()
    assert [len(request.labels) for request in requests] == sizes
    assert "".join(request.body for request in requests) == "".join(ENTRIES)
    assert {request.path for request in requests} == {"/ip_tag/_doc/_bulk"}
    assert all(
        request.repeatable == ("2" not in request.labels) for request in requests
    )


def test_empty_partitions_produce_no_requests(documents):
    assert all(
        request.labels
        for request in build_bulk_requests(documents.repartition(7)).collect()
    )


@pytest.mark.parametrize(
    "options", [{"index": "a/b"}, {"doc_type": "../x"}, {"max_documents": 0}]
)
def test_request_options_are_validated(documents, options):
    with pytest.raises(ValueError):
        build_bulk_requests(documents, **options)


def test_publishing_is_idempotent(spark, tables, scorecard, output):
    for _ in range(2):
        index = FolderIndex(spark, f"{output}/index", strict=True)
        publishing.publish_day(
            tables.tags(), scorecard, index, "2020-06-07", max_documents=4
        )
    expected = write_score_documents(
        tables.tags(), scorecard, f"{output}/text", "2020-06-07"
    )
    assert_rows_equal(index.contents().select("label", "doc"), rows_of(expected))
    assert index.items().count() == 2 * expected.count()


@pytest.mark.parametrize("job", [publishing.load_index, publishing.index_one_by_one])
@pytest.mark.parametrize("options", [{"strict": True}, {"max_request_bytes": 10}])
def test_rejection_fails_entire_delivery(spark, tables, output, job, options):
    with pytest.raises(Exception, match="rejected"):
        job(tables.index_records(), FolderIndex(spark, output, **options))
    with pytest.raises(FileNotFoundError):
        FolderIndex(spark, output).requests()


def test_bulk_files_keep_action_and_document_together(tables, output, monkeypatch):
    monkeypatch.setattr(bulk_files, "ACTIONS_PER_FILE", 7)
    n_actions = publishing.write_bulk_actions(tables.index_records(), output).count()
    files = [file.read_bytes().split(b"\n") for file in Path(output).rglob("part-*")]
    assert sum(len(lines) // 2 for lines in files) == n_actions
    for *lines, trailing_bytes in files:
        assert trailing_bytes == b"" and len(lines) % 2 == 0 and len(lines) <= 14
        assert all("index" in json.loads(action) for action in lines[::2])


def test_bulk_files_respect_byte_limit(spark, output):
    records = spark.range(0, 400, numPartitions=1).selectExpr(
        "id AS record_id", "string(id) AS doc_id", "repeat('é', 15000) AS doc"
    )
    assert publishing.write_bulk_actions(records, output).count() == 400
    sizes = [file.stat().st_size for file in Path(output).rglob("part-*")]
    assert len(sizes) == 3 and max(sizes) <= bulk_files.MAX_BULK_BYTES


@pytest.mark.parametrize(
    "job", [publishing.publish_day, publishing.publish_day_one_by_one]
)
def test_publishing_supports_custom_score_key(spark, tables, scorecard, output, job):
    index = FolderIndex(spark, output, strict=True)
    job(tables.tags(), scorecard, index, "2020-06-07", score_key="risk")
    assert {list(json.loads(item.doc))[1] for item in index.items().collect()} == {
        "risk"
    }


def test_delivery_reports_and_stores_rejected_records(spark, awkward_dir, output):
    summary = search_cluster_delivery(spark, awkward_dir, output=output).first()
    assert summary.dry_run and summary.n_documents > 0
    assert (
        summary.n_refused
        == OutputTable.open(spark, summary.refused_in).read().count()
        > 0
    )


def test_json_validation_handles_deep_nesting(spark):
    nested = '{"a":[' * 20_000 + '"]}\\""' + "]}" * 20_000
    valid = f'{{"deep":{nested},"n":1}}'
    malformed = [
        valid[:-1],
        valid + "{}",
        valid.replace('""]', '"",]'),
        valid.replace('""]', '""}'),
    ]
    rows = [
        (record_id, "id", doc)
        for record_id, doc in enumerate([valid, *malformed, valid[:90_000]])
    ]
    records = make_df(spark, rows, "record_id long, doc_id string, doc string")
    statuses = with_index_status(records).select("record_id", "status")
    assert_rows_equal(statuses, enumerate(["ok"] + ["not_object"] * 5))
    assert_rows_equal(
        count_field_types(records),
        [("deep", "object", 1, False), ("n", "number", 1, False)],
    )


def test_applying_delta_files_produces_next_day_index(tables, scorecard, output):
    def parse_ignoring_date(doc):
        return {**json.loads(doc), "tag_time": None}

    def build_index(day):
        docs_df = write_score_documents(tables.tags(), scorecard, f"{output}/text", day)
        return {ip: parse_ignoring_date(doc) for ip, doc in docs_df.collect()}

    index = build_index("2020-06-06")
    publishing.write_index_delta(
        tables.tags(), scorecard, f"{output}/delta", "2020-06-07"
    )
    for file in Path(output, "delta").rglob("part-*"):
        lines = iter(file.read_bytes().splitlines())
        for action in map(json.loads, lines):
            if "delete" in action:
                del index[action["delete"]["_id"]]
            else:
                index[action["index"]["_id"]] = parse_ignoring_date(next(lines))
    assert index == build_index("2020-06-07")


def test_request_uses_configured_path_headers_and_timeouts():
    responder = ScriptedResponder(SUCCESS_RESPONSE)
    headers = {"Authorization": "Bearer made-up"}
    assert responder.deliver(make_bulk_request(), headers=headers) == [3]
    (request,) = responder.requests
    assert (request.method, request.path, request.body) == (
        "POST",
        "/base/ip_tag/_bulk",
        "".join(ENTRIES),
    )
    expected = {
        "Host": "search.example:9200",
        "Content-Type": "application/x-ndjson",
        **headers,
    }
    assert {name: request.headers[name] for name in expected} == expected
    assert request.connection.timeouts == [10, 10] and request.connection.sock is None


def test_client_is_limited_to_twenty_connections():
    connections = set()
    barrier = threading.Barrier(20, timeout=30)

    def handle_request(request):
        connections.add(request.connection)
        barrier.wait()
        return SUCCESS_RESPONSE

    with closing(HttpClient(make_http_settings(handle_request))) as client:
        assert client.deliver_all([make_bulk_request()] * 100) == [3] * 100
    assert len(connections) == 20


def test_only_throttled_items_are_retried():
    responder = ScriptedResponder(
        (429, {}), make_bulk_error_response(201, 429, 200), SUCCESS_RESPONSE
    )
    assert responder.deliver(make_bulk_request(repeatable=False)) == [3]
    assert [request.body for request in responder.requests] == [
        "".join(ENTRIES)
    ] * 2 + [ENTRIES[1]]


@pytest.mark.parametrize("failure", [TimeoutError(), (503, {})])
def test_unknown_outcome_is_retried_only_for_idempotent_requests(failure):
    assert ScriptedResponder(failure, SUCCESS_RESPONSE).deliver(
        make_bulk_request()
    ) == [3]
    with pytest.raises(DeliveryError):
        ScriptedResponder(failure, SUCCESS_RESPONSE).deliver(
            make_bulk_request(repeatable=False)
        )


@pytest.mark.parametrize(
    ("replies", "complaint"),
    [
        (
            [make_bulk_error_response(201, 400, 201)],
            "document 2 was rejected: a reason",
        ),
        ([(401, {})], "401"),
        ([(429, {})] * 5, "429"),
    ],
)
def test_error_responses_raise_delivery_error(replies, complaint):
    with pytest.raises(DeliveryError, match=complaint):
        ScriptedResponder(*replies).deliver(make_bulk_request())


def test_executors_deliver_each_request_once(documents, tmp_path):
    def record_request(request):
        (tmp_path / uuid.uuid4().hex).write_text(request.body)
        return SUCCESS_RESPONSE

    cluster = SearchCluster(make_http_settings(record_request), max_clients=2)
    results = cluster.send(build_bulk_requests(documents, max_documents=1))
    for _ in range(2):
        assert_rows_equal(results, [("/ip_tag/_doc/_bulk", 1)] * 3)
    assert sorted(file.read_text() for file in tmp_path.iterdir()) == sorted(ENTRIES)


def test_open_destination_dispatches_on_url_or_path(spark, output):
    assert isinstance(
        publishing.open_destination(spark, "https://search.example"), SearchCluster
    )
    assert isinstance(publishing.open_destination(spark, output), FolderIndex)
