"""Strict JSON decoding of request bodies and feed payloads.

A body counts as JSON only when ``try_parse_json`` accepts it: double
quotes, no repeated keys, no cut-off text.  ``from_json`` is not used as
the validity test because it accepts single quotes and cannot tell an
absent key from a null one.
"""

from __future__ import annotations

import json
import uuid

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON kinds as the variant type names report them.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Spark's JSON parser stops after the first complete value and ignores what
# follows.  So a text is parsed with this value appended in an array, and
# counts only when the value comes out right after it.  It is new in every
# process, and no text can hold it.
_END = uuid.uuid4().hex
_JSON_SPACE = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_json(text: Column | str) -> Column:
    """The text as a VARIANT, or null when it is not one strict JSON value."""
    parsed = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{_END}"]')))
    return F.when(F.try_variant_get(parsed, "$[1]", "string") == _END, F.try_variant_get(parsed, "$[0]", "variant"))


def json_elements(text: Column | str) -> Column:
    """The elements of a JSON array as ARRAY<VARIANT>, or any other strict
    JSON value as the only element; null when the text is not strict JSON.

    Elements are decoded one by one, so only an element, not the text, has
    to fit the size limit of a VARIANT.
    """
    body = F.trim(_col(text), F.lit(_JSON_SPACE))
    opened = F.concat(F.left(body, F.length(body) - 1), F.lit(f',"{_END}"]'))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(opened, "array<variant>", options)
    last = F.try_variant_get(F.try_element_at(parsed, F.lit(-1)), "$", "string")
    single = strict_json(body)
    return (
        F.when(body.rlike(r"\A\[[ \t\r\n]*\]\z"), F.array().cast("array<variant>"))
        .when(
            body.startswith("["),
            F.when(body.endswith("]") & (last == _END), F.slice(parsed, 1, F.size(parsed) - 1)),
        )
        .when(single.isNotNull(), F.array(single))
    )


def json_kind(value: Column | str) -> Column:
    """'object', 'array', 'string', 'number', 'boolean' or 'null' of a VARIANT.

    Null for a SQL null (an absent key or an undecodable text).
    """
    v = _col(value)
    sch = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(sch.startswith("OBJECT"), F.lit("object"))
        .when(sch.startswith("ARRAY"), F.lit("array"))
        .when(sch == "STRING", F.lit("string"))
        .when(sch == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def is_json_object(value: Column | str) -> Column:
    """True when the VARIANT holds a JSON object; false for other values and nulls."""
    v = _col(value)
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def json_path(key: str) -> str:
    """Variant path of one top-level key."""
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def member(value: Column | str, key: str) -> Column:
    """The value of a top-level key as a VARIANT: SQL null when absent,
    a variant null when the JSON value is null."""
    return F.try_variant_get(_col(value), json_path(key), "variant")


def has_key(value: Column | str, key: str) -> Column:
    """True when the object holds the key, whatever its value."""
    return F.coalesce(member(value, key).isNotNull(), F.lit(False))


def field_text(value: Column | str, key: str) -> Column:
    """A key's value as text: strings as they are, other scalars, arrays
    and objects as their JSON text, null for JSON null or an absent key."""
    return F.try_variant_get(_col(value), json_path(key), "string")


def json_integer(value: Column | str) -> Column:
    """A JSON integer, or a string of ASCII digits, as BIGINT; else null."""
    v = _col(value)
    sch = F.schema_of_variant(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(sch.isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))
        .when((sch == "STRING") & text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))
    )


def json_number_as(value: Column | str, type_name: str) -> Column:
    """A JSON number cast to ``type_name`` (null when not a number or out of range)."""
    v = _col(value)
    return F.when(json_kind(v) == "number", F.try_variant_get(v, "$", type_name))


def json_string(value: Column | str) -> Column:
    """The text of a JSON string, or a scalar's JSON text; null for JSON null."""
    return F.try_variant_get(_col(value), "$", "string")


def scalar_text(value: Column | str) -> Column:
    """A JSON string as it is, or a JSON integer of any size as its digits; else null."""
    v = _col(value)
    sch = F.schema_of_variant(v)
    # Integers beyond BIGINT are held as decimals without a fraction.
    integer = sch.isin(*_INTEGER_TYPES) | sch.rlike(r"\ADECIMAL\((19|[23][0-9]),0\)\z")
    return F.when((sch == "STRING") | integer, F.try_variant_get(v, "$", "string"))


def json_text(value: Column | str) -> Column:
    """Compact JSON text of a VARIANT."""
    return F.to_json(_col(value))


def _reject_constant(_name):
    raise ValueError("not JSON")


@F.pandas_udf(T.BooleanType())
def _repeats_keys(texts: pd.Series) -> pd.Series:
    out = []
    for text in texts:
        if text is None:
            out.append(False)
            continue
        repeats = []

        def note_repeat(pairs):
            keys = dict(pairs)
            if len(keys) != len(pairs):
                repeats.append(True)
            return keys

        try:
            json.loads(text, object_pairs_hook=note_repeat, parse_constant=_reject_constant)
            out.append(bool(repeats))
        except (ValueError, RecursionError):
            out.append(False)
    return pd.Series(out, dtype="boolean")


def repeats_keys(text: Column | str) -> Column:
    """True when the text is JSON except that some object repeats a key.

    Spark's strict parser rejects such text without saying why, so this
    Arrow-batched helper re-reads it; apply it only to texts that failed
    ``strict_json``.
    """
    return _repeats_keys(_col(text))
