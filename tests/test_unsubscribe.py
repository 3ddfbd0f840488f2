"""Unsubscribe queries checked against the Python statement of the rules and reference SQL."""

from __future__ import annotations

import collections

import duckdb
import pytest

from mailrill.operators import unsubscribe as us
from mailrill.plans import unsubscribe
from tests import model
from tests.conftest import normalize


def _rows(tables, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.execute(sql.replace("{t}", tables)).fetchall()


def _requests(tables):
    return _rows(
        tables,
        "select requestId, receivedAt, pathParameters, rawPath, queryStringParameters, body, messageId "
        "from '{t}/unsubscribe_requests.parquet'",
    )


def expected_decisions(tables):
    queue = {r[0].lower() for r in _rows(tables, "select messageId from '{t}/email_queue.parquet' where messageId is not null")}
    recorded = {r[0].lower() for r in _rows(tables, "select messageId from '{t}/unsubscribes.parquet'")}
    resolved = []
    for rid, recv, pp, raw, qp, body, mid in _requests(tables):
        route, token, bad = model.resolve_token(pp, raw, qp, body, mid)
        resolved.append((rid, recv, route, token, bad))
    taken = set()
    out = {}
    for rid, recv, route, token, bad in sorted(resolved):
        if bad:
            code, outcome = 500, "bad_body"
        elif token is None:
            code, outcome = 400, "missing"
        elif not model.valid_uuid(token):
            code, outcome = 400, "invalid"
        elif token.lower() not in queue:
            code, outcome = 404, "not_found"
        elif token.lower() in recorded or token.lower() in taken:
            code, outcome = 409, "already_unsubscribed"
        else:
            code, outcome = 200, "unsubscribed"
            taken.add(token.lower())
        out[rid] = (token, code, outcome, normalize(recv))
    return out


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_resolve_message_id(spark, tables):
    got = {r.requestId: (r.route, r.token, r.badBody) for r in unsubscribe.resolve_message_id(spark, tables).collect()}
    exp = {rid: model.resolve_token(pp, raw, qp, body, mid) for rid, _r, pp, raw, qp, body, mid in _requests(tables)}
    assert got == exp


def test_process_unsubscribes(spark, tables):
    df = unsubscribe.process_unsubscribes(spark, tables)
    assert df.columns == ["requestId", "token", "statusCode", "outcome", "unsubscribedAt"]
    got = {r.requestId: (r.token, r.statusCode, r.outcome, normalize(r.unsubscribedAt)) for r in df.collect()}
    exp = expected_decisions(tables)
    import datetime as dt

    assert got == {k: (t, c, o, dt.datetime(2025, 9, 1) if c == 200 else None) for k, (t, c, o, _r) in exp.items()}


def test_each_accepted_email_recorded_once(spark, small):
    from mailrill.sources.tables import read_table

    run = unsubscribe.new_run_dir(spark, "unsubscribe-test")
    out = unsubscribe.run_unsubscribes(
        spark, read_table(spark, small, "unsubscribe_requests"), read_table(spark, small, "email_queue"),
        read_table(spark, small, "unsubscribes"), f"{run}/unsubscribes", run,
    )
    ids = [r.messageId for r in spark.read.parquet(out.unsubscribes_path).collect()]
    accepted = [r for r in spark.read.parquet(out.outcomes_path).collect() if r.statusCode == 200]
    assert len(ids) == len(set(ids)) == len(accepted)
    assert all(i == i.lower() for i in ids)


def test_validate_and_path_tokens(spark, tables):
    got = {r.requestId: (r.token, r.isValid) for r in unsubscribe.validate_uuid(spark, tables).collect()}
    exp = {}
    for rid, _r, pp, raw, qp, body, mid in _requests(tables):
        token = model.resolve_token(pp, raw, qp, body, mid)[1]
        if token is not None:
            exp[rid] = (token, model.valid_uuid(token))
    assert got == exp
    paths = {r.requestId: r.token for r in unsubscribe.extract_path_token_values(spark, tables).collect()}
    assert paths == {rid: model.path_token(raw) for rid, _r, _p, raw, _q, _b, _m in _requests(tables) if raw}


def test_outcome_report_counts_every_request(spark, tables):
    exp = collections.Counter()
    for _rid, (_t, code, outcome, recv) in expected_decisions(tables).items():
        exp[(recv.date(), code, outcome)] += 1
    got = {(r.day, r.statusCode, r.outcome): r.requests for r in unsubscribe.unsubscribe_outcome_report(spark, tables).collect()}
    assert got == dict(exp)


@pytest.mark.parametrize(
    "path,token",
    [
        ("/prod/unsubscribe/abc", "abc"),
        ("/prod/UNSUBSCRIBE/abc", "abc"),
        ("/unsubscribe/abc/", "abc/"),
        ("/unsubscribe/", None),
        ("/other", None),
        ("/unsubscribe/a\nb", None),
        ("/unsubscribe/x/unsubscribe/y", "x/unsubscribe/y"),
    ],
)
def test_path_token_edges(spark, path, token):
    from pyspark.sql import functions as F

    from mailrill.functions.text import extract_path_token

    got = spark.createDataFrame([(path,)], "p string").select(extract_path_token(F.col("p"))).collect()[0][0]
    assert got == token == model.path_token(path)




def test_report_queries_match_sql(spark, tables):
    from mailrill.plans import unsubscribe_sql as sql
    from tests.conftest import assert_same_rows

    assert_same_rows(unsubscribe.unsubscribed_users(spark, tables), sql.UNSUBSCRIBED_USERS_SQL, tables)
    assert_same_rows(unsubscribe.unsubscribe_rate_by_category(spark, tables), sql.UNSUBSCRIBE_RATE_BY_CATEGORY_SQL, tables)
    assert_same_rows(unsubscribe.suppression_list(spark, tables), sql.SUPPRESSION_LIST_SQL, tables)


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_token_checks_and_first_requests(spark, tables, monkeypatch, broadcast_rows):
    monkeypatch.setattr(us, "REQUEST_BROADCAST_ROWS", broadcast_rows)
    queue = {r[0].lower() for r in _rows(tables, "select messageId from '{t}/email_queue.parquet' where messageId is not null")}
    recorded = {r[0].lower() for r in _rows(tables, "select messageId from '{t}/unsubscribes.parquet'")}
    tokens = [(r[0], model.resolve_token(*r[2:])[1]) for r in _requests(tables)]
    valid = [(rid, token.lower()) for rid, token in tokens if model.valid_uuid(token)]
    checks = unsubscribe.unsubscribe_token_checks(spark, tables)
    assert sorted(map(tuple, checks.collect())) == sorted((rid, t, t in queue, t in recorded) for rid, t in valid)

    by_token = collections.defaultdict(list)
    for rid, token in valid:
        if token in queue and token not in recorded:
            by_token[token].append(rid)
    expected = sorted((rid, t, rid == min(ids), len(ids)) for t, ids in by_token.items() for rid in ids)
    assert sorted(map(tuple, unsubscribe.first_request_per_message(spark, tables).collect())) == expected


def test_queue_is_cut_to_requested_ids_before_any_shuffle(spark, small):
    plan = unsubscribe.unsubscribe_token_checks(spark, small)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin [_k") == 2 and plan.count("LeftSemi") == 2


@pytest.mark.parametrize(
    "query", [unsubscribe.unsubscribe_token_checks, unsubscribe.first_request_per_message, unsubscribe.unsubscribe_outcome_report]
)
def test_bodies_are_parsed_once(spark, small, monkeypatch, query):
    parsed = []

    def parse(requests, original=us.parse_requests):
        parsed.append(original(requests))
        return parsed[-1]

    monkeypatch.setattr(us, "parse_requests", parse)
    plan = query(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert len(parsed) == 1 and "parseJson" not in plan
    # The strict parse tries a body three times: as it is, in a list and in an object.
    assert parsed[0]._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 3
