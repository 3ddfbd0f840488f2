"""Live unsubscribe answers against a request-at-a-time simulation, for any order of arrival and across crashes."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from mailrill.plans import streams
from mailrill.schemas import EMAIL_QUEUE, UNSUBSCRIBES
from mailrill.sources import batches
from mailrill.sources.tables import read_table
from mailrill.streaming import jobs
from tests import model
from tests.conftest import duckdb_rows, normalize
from tests.test_streams import add_files, split_table


def simulate(tables: str) -> dict[int, tuple]:
    """Every request in order of arrival, answered from what the tables held at that time."""

    def since(table):
        rows = duckdb_rows(f'SELECT lower("messageId"), "createdAt" FROM {table} WHERE "messageId" IS NOT NULL', tables)[1]
        first = {}
        for key, at in rows:
            at = dt.datetime.min if at is None else normalize(at)
            first[key] = min(at, first.get(key, at))
        return first

    queued, recorded, taken, out = since("email_queue"), since("unsubscribes"), set(), {}
    sql = 'SELECT "requestId", "receivedAt", "pathParameters", "rawPath", "queryStringParameters", body, "messageId" FROM unsubscribe_requests'
    requests = [(normalize(r[1]), r[0], model.resolve_token(*r[2:])) for r in duckdb_rows(sql, tables)[1]]
    for at, request, (_, token, bad) in sorted(requests, key=lambda r: r[:2]):
        key = (token or "").lower()
        if bad:
            answer = (500, "bad_body")
        elif token is None:
            answer = (400, "missing")
        elif not model.valid_uuid(token):
            answer = (400, "invalid")
        elif queued.get(key, dt.datetime.max) > at:
            answer = (404, "not_found")
        elif recorded.get(key, dt.datetime.max) <= at or key in taken:
            answer = (409, "already_unsubscribed")
        else:
            answer = (200, "unsubscribed")
            taken.add(key)
        out[request] = (token, *answer, at if answer[0] == 200 else None)
    return out


def answers(spark, paths) -> dict[int, tuple]:
    rows = jobs.live_outcomes(spark, paths).collect()
    assert len(rows) == len({r.requestId for r in rows})
    return {r.requestId: (r.token, r.statusCode, r.outcome, normalize(r.unsubscribedAt)) for r in rows}


def start(spark, src, paths, read_queue, read_unsubscribes):
    source = jobs.stream_source(spark, str(src), "unsubscribe_requests", max_files_per_trigger=1)
    jobs.start_live_unsubscribe_stream(spark, source, read_queue, read_unsubscribes, paths).awaitTermination()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_query_answers_as_of_each_arrival(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = streams.live_unsubscribes_stream(spark, tables).collect()
    expected = simulate(tables)
    assert len(rows) == len(expected)
    assert {r.requestId: (r.token, r.statusCode, r.outcome, normalize(r.unsubscribedAt)) for r in rows} == expected


def test_batches_in_reverse_order_and_a_restart_change_nothing(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "FOLD_EVERY", 2)
    src = tmp_path / "src"
    src.mkdir()
    paths = streams.live_unsubscribe_paths(str(tmp_path / "run"))
    tables = [lambda: read_table(spark, small, "email_queue"), lambda: read_table(spark, small, "unsubscribes")]
    newest_first = split_table(small, "unsubscribe_requests", 5, sort_by="receivedAt")[::-1]
    for k, chunk in enumerate(newest_first):
        add_files(src, [chunk], k)
        if k in (2, 4):
            start(spark, src, paths, *tables)
    expected = simulate(small)
    assert answers(spark, paths) == expected
    recorded = [(r.messageId, normalize(r.createdAt)) for r in jobs.live_unsubscribes(spark, paths).collect()]
    assert sorted(recorded) == sorted((t.lower(), at) for t, code, _, at in expected.values() if code == 200)


def uuid(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


def request_rows(spark, path: Path, rows: list[tuple[int, int, str]]) -> None:
    """Requests (id, minute of arrival, email id) as another file of the stream."""
    schema = "requestId long, receivedAt timestamp, messageId string"
    frame = spark.createDataFrame([(i, dt.datetime(2025, 5, 1, 0, m), e) for i, m, e in rows], schema)
    empty = F.lit(None)
    frame.select(
        "requestId", "receivedAt", empty.cast("map<string,string>").alias("pathParameters"), empty.cast("string").alias("rawPath"),
        empty.cast("map<string,string>").alias("queryStringParameters"), empty.cast("string").alias("body"), "messageId",
    ).coalesce(1).write.mode("append").parquet(str(path))


def test_a_running_stream_sees_new_rows_and_revises_answers(spark, tmp_path):
    src, queue, records = tmp_path / "requests", str(tmp_path / "queue"), str(tmp_path / "records")
    paths = streams.live_unsubscribe_paths(str(tmp_path / "run"))

    def add(table: str, schema, email: str, minute: int) -> None:
        row = {"messageId": email, "createdAt": dt.datetime(2025, 5, 1, 0, minute)}
        values = [tuple(row.get(f.name) for f in schema.fields)]
        spark.createDataFrame(values, schema).write.mode("append").parquet(table)

    def run() -> dict[int, int]:
        start(spark, src, paths, lambda: spark.read.schema(EMAIL_QUEUE).parquet(queue), lambda: spark.read.schema(UNSUBSCRIBES).parquet(records))
        return {r: a[1] for r, a in answers(spark, paths).items()}

    add(queue, EMAIL_QUEUE, uuid(1), 0)
    add(records, UNSUBSCRIBES, uuid(9), 0)
    request_rows(spark, src, [(1, 20, uuid(1)), (2, 20, uuid(2)), (3, 30, uuid(1))])
    assert run() == {1: 200, 2: 404, 3: 409}
    add(queue, EMAIL_QUEUE, uuid(2), 25)
    add(queue, EMAIL_QUEUE, uuid(3), 0)
    add(records, UNSUBSCRIBES, uuid(3), 40)
    # An older request for the first email, one for each email that is new in the queue, and one after a new record.
    request_rows(spark, src, [(4, 10, uuid(1).upper()), (5, 26, uuid(2)), (6, 24, uuid(2)), (7, 39, uuid(3)), (8, 40, uuid(3))])
    assert run() == {1: 409, 2: 404, 3: 409, 4: 200, 5: 200, 6: 404, 7: 200, 8: 409}
    assert {(r.messageId, r.createdAt.minute) for r in jobs.live_unsubscribes(spark, paths).collect()} == {(uuid(1), 10), (uuid(2), 26), (uuid(3), 39)}


def test_a_crash_before_the_marker_shows_nothing(spark, small, tmp_path, monkeypatch):
    src = tmp_path / "src"
    src.mkdir()
    rng = random.Random(1)
    chunks = split_table(small, "unsubscribe_requests", 2)
    rng.shuffle(chunks)
    add_files(src, chunks, 0)
    paths = streams.live_unsubscribe_paths(str(tmp_path / "run"))
    tables = [lambda: read_table(spark, small, "email_queue"), lambda: read_table(spark, small, "unsubscribes")]

    def fail(*_):
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "finish_batch", fail)
        with pytest.raises(StreamingQueryException):
            start(spark, src, paths, *tables)
    assert answers(spark, paths) == {} and jobs.live_unsubscribes(spark, paths).count() == 0
    start(spark, src, paths, *tables)
    assert answers(spark, paths) == simulate(small)
