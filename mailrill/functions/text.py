"""Text expressions: event-type prefix, unsubscribe path tokens, UUID checks, header maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The provider prefixes email event types with this text ("email.opened").
EVENT_PREFIX = r"\Aemail\."

# Everything after the leftmost "/unsubscribe/" of a path, ASCII case ignored.
UNSUBSCRIBE_PATH = r"(?is)/unsubscribe/(.*)\z"

# Characters JavaScript treats as line terminators.
LINE_BREAK = r"[\n\r\u2028\u2029]"

# A UUID of versions 1 to 5 with the RFC 4122 variant, either case.
UUID_V1_TO_V5 = r"(?i)\A[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"


def strip_event_prefix(event_type: Column) -> Column:
    """Removes one leading ``email.`` (case-sensitive); nothing else changes."""
    return F.regexp_replace(event_type, EVENT_PREFIX, "")


def extract_path_token(path: Column) -> Column:
    """The text after the leftmost ``/unsubscribe/`` of ``path``.

    NULL when the path lacks it, when the rest is empty, or when the rest
    holds a line break; no trimming or URL decoding.
    """
    rest = F.regexp_extract(path, UNSUBSCRIBE_PATH, 1)
    return F.when((rest != F.lit("")) & ~rest.rlike(LINE_BREAK), rest)


def is_valid_uuid(token: Column) -> Column:
    """True when the whole text is a version 1-5 UUID; NULL for NULL."""
    return token.rlike(UUID_V1_TO_V5)


def non_empty(text: Column) -> Column:
    """The text, or NULL when it is NULL or empty (a falsy string)."""
    return F.when(text != F.lit(""), text)


def drop_empty_values(headers: Column) -> Column:
    """The map without entries whose value is NULL or empty; NULL map stays NULL."""
    return F.map_filter(headers, lambda _k, v: v.isNotNull() & (v != F.lit("")))


def header_value(headers: Column, name: str) -> Column:
    """Value of the header ``name``, names compared ignoring case.

    When several names differ only in case the last one wins, as when the
    headers are copied into an object under lower-case names.
    """
    lowered = name.lower()
    matches = F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == F.lit(lowered))
    return F.try_element_at(matches, F.lit(-1))["value"]
