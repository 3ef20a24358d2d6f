"""Fields of removed-product records.

Records come from a remote service whose payload has no fixed schema:
``productId`` is sometimes a string, ``removedAt`` is ISO text with a
``Z``, text without a zone, or epoch milliseconds.  These expressions
read one record (a VARIANT) into typed columns and give null for
anything else, so one odd record cannot fail a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roster.functions.json_fields import (
    json_integer,
    json_kind,
    json_number_as,
    json_string,
    member,
)

# removedAt text forms: ISO 8601 in UTC with a Z, and date-time without a zone.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"
PLAIN_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Epoch milliseconds further off than this don't fit a TIMESTAMP.
MAX_MILLIS = (2**63 - 1) // 1000

# Feed names the service serves, and what each removes products for.
FEEDS = ("removed_products", "removed_small_image")


def product_id(record: Column) -> Column:
    """``productId`` as BIGINT: a JSON integer or a string of digits."""
    return json_integer(member(record, "productId"))


def seller_id(record: Column) -> Column:
    """``sellerId`` as BIGINT when it is a JSON number or digit string."""
    v = member(record, "sellerId")
    return F.coalesce(json_integer(v), json_number_as(v, "bigint"))


def removed_at(record: Column) -> Column:
    """``removedAt`` as a TIMESTAMP read as UTC; null when unreadable."""
    v = member(record, "removedAt")
    kind = json_kind(v)
    text = json_string(v)
    millis = json_number_as(v, "bigint")
    return (
        F.when((kind == "string") & text.rlike(ISO_UTC_PATTERN), F.try_to_timestamp(text))
        .when(
            (kind == "string") & text.rlike(PLAIN_PATTERN),
            F.try_to_timestamp(F.concat(F.replace(text, F.lit(" "), F.lit("T")), F.lit("Z"))),
        )
        .when((kind == "number") & millis.between(-MAX_MILLIS, MAX_MILLIS), F.timestamp_millis(millis))
    )


def text_field(record: Column, key: str) -> Column:
    """A key as text (strings as they are, other scalars as JSON text)."""
    return json_string(member(record, key))


def int_field(record: Column, key: str, type_name: str = "int") -> Column:
    """A numeric key cast to ``type_name``; null when not a number."""
    v = member(record, key)
    return F.coalesce(json_number_as(v, type_name), json_integer(v).try_cast(type_name))
