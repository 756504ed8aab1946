"""Lenient typing of text fields from the tab-separated exports.

The rules of the typed sources: empty text is NULL; a timestamp is
``yyyy-MM-dd H:mm:ss`` with a one- or two-digit hour, a space or ``T``
separator and an optional seconds fraction of up to nine digits, read as UTC; a double is an
integer or a decimal with a point (no thousands separators, no decimal
comma); a boolean is true or false in any case. Text failing its type gives
NULL. Each rule also has a validity test, used to quarantine bad lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_T = r"^(\d{4}-\d{2}-\d{2})T"
_DOUBLE = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def parse_timestamp(c: Column) -> Column:
    """Timestamp text -> timestamp (UTC), NULL when it does not parse."""
    text = F.regexp_replace(empty_to_null(c), _DATE_T, "$1 ")
    return F.try_to_timestamp(
        F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd H:mm:ss[.SSSSSSSSS] Z")
    )


def parse_double(c: Column) -> Column:
    """Integer or point-decimal text -> double, NULL otherwise."""
    text = empty_to_null(c)
    return F.when(text.rlike(_DOUBLE), text.cast("double"))


def parse_boolean(c: Column) -> Column:
    """true/false in any case -> boolean, NULL otherwise."""
    text = F.lower(empty_to_null(c))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


PARSERS = {
    "string": empty_to_null,
    "timestamp": parse_timestamp,
    "double": parse_double,
    "boolean": parse_boolean,
}


def typed(c: Column, type_name: str) -> Column:
    return PARSERS[type_name](c)


def fails_type(c: Column, type_name: str) -> Column:
    """True when the text is non-empty and does not parse as ``type_name``."""
    if type_name == "string":
        return F.lit(False)
    return (F.coalesce(c, F.lit("")) != "") & typed(c, type_name).isNull()
