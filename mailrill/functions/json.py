"""Strict JSON parsing and JavaScript-style field access, as column expressions.

Message bodies and webhook payloads are JSON text that the email services read
with JavaScript's ``JSON.parse``: one value, no trailing text, no single quotes, comments or
``NaN``, and a repeated key keeps its last value. Spark's ``try_parse_json``
is strict about quotes, comments and ``NaN`` but ignores text after the first
value, so :func:`strict_json` also parses the text wrapped as the only
element of an array and as the only member of an object: trailing text breaks
at least one of the two wrappers, a single value breaks neither.

Fields are then read the way JavaScript destructuring reads them, and tested
for JavaScript truthiness (absent, ``null``, ``""``, ``0`` and ``false`` are
falsy; ``"0"``, ``" "``, objects and arrays are truthy).

Everything here is built from Spark's variant functions, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON text of a number equal to zero (0, -0, 0.0, 0e5, ...).
_ZERO_NUMBER = r"\A-?0(\.0+)?([eE][-+]?[0-9]+)?\z"


def strict_json(text: Column) -> Column:
    """The parsed value of ``text`` when it is one strict JSON value, else NULL.

    A JSON ``null`` body parses to a variant null (not SQL NULL); callers
    that treat it as unusable test :func:`is_json_null`.
    """
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(
        as_member.isNotNull() & as_element.isNotNull(),
        F.try_variant_get(as_member, "$.v", "variant"),
    )


def is_json_null(value: Column) -> Column:
    """True for a JSON ``null`` value; NULL when ``value`` is SQL NULL."""
    return F.is_variant_null(value)


def field(value: Column, path: str) -> Column:
    """The variant at ``path`` (for example ``$.data.email_id``), NULL when absent.

    A path through a non-object (an array, a number, a string) is absent.
    """
    return F.try_variant_get(value, path, "variant")


def json_text(value: Column) -> Column:
    """Text of a JSON value as the pipeline stores it.

    Strings are returned unchanged; JSON ``null`` and absent values give NULL;
    numbers, booleans, objects and arrays give their compact JSON text.
    """
    compact = F.to_json(value)
    return (
        F.when(value.isNull() | F.is_variant_null(value), F.lit(None).cast("string"))
        .when(compact.startswith('"'), F.try_variant_get(value, "$", "string"))
        .otherwise(compact)
    )


def is_truthy(value: Column) -> Column:
    """JavaScript truthiness of a JSON value; absent (SQL NULL) is falsy. Never NULL."""
    compact = F.to_json(value)
    falsy = (
        value.isNull()
        | F.is_variant_null(value)
        | (compact == F.lit('""'))
        | (compact == F.lit("false"))
        | compact.rlike(_ZERO_NUMBER)
    )
    return F.coalesce(~falsy, F.lit(False))


def is_json_string(value: Column) -> Column:
    """True when the JSON value is a string; False for other values and absence."""
    return F.coalesce(F.to_json(value).startswith('"'), F.lit(False))
