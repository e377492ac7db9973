"""Parsing and judging snapshot payloads.

A payload is one JSON document ``{"time": <epoch s>, "states": [[17 values], ...]}``.
It is parsed once per landing, on the executors, with ``from_json``, as the only
element of a list: text or a second document after the first then shows.  Each
vector value is kept as a ``VARIANT`` so that the JSON type of every value is
known: a typed column only accepts a value of its own JSON type and turns
anything else into NULL.  For the text view of a vector the values are parsed
as strings instead, which keeps numbers exactly as written.

Verdicts, in order of precedence:

* ``invalid_json`` - the payload is not a well-formed JSON object;
* ``no_states``    - ``states`` is absent, null or an empty array;
* ``bad_width``    - the longest vector does not have exactly 17 values;
* ``ok``           - usable, even when some vectors are shorter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VECTOR_WIDTH = 17

VERDICT_OK = "ok"
VERDICT_INVALID_JSON = "invalid_json"
VERDICT_NO_STATES = "no_states"
VERDICT_BAD_WIDTH = "bad_width"

_CORRUPT = "_corrupt_record"
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# JSON integers arrive as one of these variant types.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _schema(element_type: str) -> str:
    document = f"struct<time variant, states array<array<{element_type}>>>"
    return f"struct<documents array<{document}>, {_CORRUPT} string>"


def parse(payload: Column, element_type: str = "variant") -> Column:
    """The payload as a struct ``(time, states)``; NULL unless it is one document of that shape.

    ``element_type`` is ``variant`` for typed decoding or ``string`` for the
    text of each value.
    """
    listed = F.from_json(F.concat(F.lit('{"documents":['), payload, F.lit("]}")), _schema(element_type), _JSON_OPTIONS)
    only = lambda p: F.when(p[_CORRUPT].isNull() & (F.size(p["documents"]) == 1), F.get(p["documents"], F.lit(0)))
    # The one-element array binds the parsed payload, which would be parsed again for each use.
    return F.get(F.transform(F.array(listed), only), F.lit(0))


def _documents(payload: Column) -> Column:
    """The documents in a payload of any shape; NULL when it is not well-formed JSON."""
    return F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))), "$", "array<variant>")


def _well_formed_object(payload: Column) -> Column:
    return F.regexp_like(payload, F.lit(r"^[ \t\r\n]*\{")) & F.coalesce(F.size(_documents(payload)) == 1, F.lit(False))


def _fallback_states(payload: Column) -> Column:
    """``states`` of a well-formed object whose vectors are not all arrays."""
    return F.when(
        _well_formed_object(payload),
        F.try_variant_get(F.get(_documents(payload), F.lit(0)), "$.states", "array<variant>"),
    )


def verdict(payload: Column, parsed: Column) -> Column:
    """The verdict of one payload given its parsed struct."""
    states = parsed["states"]
    corrupt = parsed.isNull()
    widest = F.array_max(F.transform(states, lambda v: F.size(v)))
    fallback = _fallback_states(payload)
    return (
        F.when(
            corrupt,
            F.when(~_well_formed_object(payload), F.lit(VERDICT_INVALID_JSON))
            .when(fallback.isNull() | (F.size(fallback) == 0), F.lit(VERDICT_NO_STATES))
            .otherwise(F.lit(VERDICT_BAD_WIDTH)),
        )
        .when(states.isNull() | (F.size(states) == 0), F.lit(VERDICT_NO_STATES))
        .when(widest.isNull() | (widest != VECTOR_WIDTH), F.lit(VERDICT_BAD_WIDTH))
        .otherwise(F.lit(VERDICT_OK))
    )


def n_vectors(payload: Column, parsed: Column) -> Column:
    """Number of elements of ``states``, vectors or not; NULL when it is missing or unreadable."""
    return F.when(parsed.isNotNull(), F.size(parsed["states"])).otherwise(F.size(_fallback_states(payload)))


def max_width(parsed: Column) -> Column:
    """Length of the longest vector; NULL when there is no vector."""
    return F.when(
        parsed.isNotNull(),
        F.array_max(F.transform(parsed["states"], lambda v: F.size(v))),
    )


def envelope_time(parsed: Column) -> Column:
    """The document's own ``time`` when it is a JSON integer."""
    return as_long(parsed["time"])


# Typed access to one variant value.  A value of another JSON type is NULL.


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def as_string(v: Column) -> Column:
    return F.when(_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_long(v: Column) -> Column:
    return F.when(_kind(v).isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))


def as_int(v: Column) -> Column:
    return F.when(_kind(v).isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", "int"))


def as_double(v: Column) -> Column:
    kind = _kind(v)
    numeric = kind.isin("DOUBLE", "FLOAT", *_INTEGER_TYPES) | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, "$", "double"))


def as_boolean(v: Column) -> Column:
    return F.when(_kind(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def as_int_array(v: Column) -> Column:
    """A list of JSON integers; NULL when any element is of another type."""
    values = F.try_variant_get(v, "$", "array<variant>")
    whole = F.forall(values, lambda x: x.isNull() | _kind(x).isin("VOID", *_INTEGER_TYPES))
    return F.when(_kind(v).startswith("ARRAY") & whole, F.try_variant_get(v, "$", "array<int>"))
