"""Queries whose result plain SQL can state, compared with their reference SQL."""

from __future__ import annotations

import pytest

from mailrill.plans import ingest, ingest_sql, unsubscribe, unsubscribe_sql, webhooks, webhooks_sql
from tests.conftest import assert_same_rows

CASES = [
    (ingest.dedupe_event_messages, ingest_sql.DEDUPE_EVENT_MESSAGES_SQL),
    (webhooks.drop_empty_headers, webhooks_sql.DROP_EMPTY_HEADERS_SQL),
    (unsubscribe.extract_path_token_values, unsubscribe_sql.EXTRACT_PATH_TOKEN_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd", "medium"])
def test_matches_reference_sql(spark, request, folder, query, reference):
    tables = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables), reference, tables)
