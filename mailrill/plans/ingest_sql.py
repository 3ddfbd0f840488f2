"""Reference SQL for the ingest queries that need no JSON semantics, written for DuckDB."""

DEDUPE_EVENT_MESSAGES_SQL = """
SELECT "messageId", any_value(body) AS body, any_value("sentAt") AS "sentAt", count(*) AS copies
FROM event_messages GROUP BY "messageId"
"""
