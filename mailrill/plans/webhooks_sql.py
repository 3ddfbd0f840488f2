"""Reference SQL for the webhook queries that need no signature or JSON semantics, written for DuckDB."""

DROP_EMPTY_HEADERS_SQL = """
SELECT "deliveryId",
       map_from_entries(list_filter(map_entries(headers), lambda e: e.value IS NOT NULL AND e.value <> '')) AS headers
FROM webhook_deliveries
"""
