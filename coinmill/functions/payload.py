"""Expressions over decoded quote objects.

A page body is parsed once into Spark's ``VARIANT`` type; each quote object is
read as ``map<string, variant>``, which tells a missing key (no entry) from a
JSON ``null`` (an entry holding a variant null).  All checks and conversions
below are built-in expressions, evaluated inside the JVM.

``VARIANT`` keeps numbers with an exponent or over 38 digits as doubles.  So that no
digit is lost, the numbers of a body that has such ones become marked strings before it
is parsed; the expressions below tell them from text, and ``as_json`` writes them as they
came.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 14 keys every quote object must carry, in payload order.
REQUIRED_KEYS = [
    "id", "symbol", "name", "current_price", "market_cap", "market_cap_rank",
    "total_volume", "high_24h", "low_24h", "price_change_24h",
    "price_change_percentage_24h", "ath", "ath_date", "last_updated",
]

TEXT_KEYS = ["id", "symbol", "name"]
NUMBER_KEYS = [
    "current_price", "market_cap", "total_volume", "high_24h", "low_24h",
    "price_change_24h", "price_change_percentage_24h", "ath",
]
RANK_KEY = "market_cap_rank"
TIME_KEYS = ["ath_date", "last_updated"]

# Payload key -> bronze column.
BRONZE_NAMES = {"id": "coin_id", "name": "name_"}

MAX_TEXT_LENGTH = 50
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767

# Numeric text: optional sign, digits with an optional fraction, optional exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# ISO-8601 local date-time with an optional zone suffix.
ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"

_END = "~end~"

# A body without a match has no number that ``VARIANT`` would round.
_ROUNDED_NUMBER = r"[0-9][eE][0-9+-]|[0-9.]{39}"

# Stands before the digits of a number.  Unicode keeps this character for use inside
# programs, so no text that is exchanged holds it.
_NUMBER_MARK = "\ufdd0"
# What precedes a number outside of strings, and the number.  Digits that are no JSON number,
# or that stand where a key should, stay as they are or become two strings in a row, so a
# faulty body stays faulty.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(?>(-?(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?+(?:[eE][+-]?[0-9]++)?+))(?!\s*+:)"
)


def parse_array(body: Column) -> Column:
    """The body as ``array<variant>``; null unless it parses completely as a
    JSON array.

    The JSON parser stops after the first complete value.  A marker behind the
    body shows whether the body was that value and nothing more.  An object that
    repeats a key is ambiguous and does not parse.
    """
    marked = F.when(body.rlike(_ROUNDED_NUMBER), F.regexp_replace(
        body, _NEXT_NUMBER, f'$1"{_NUMBER_MARK}$2"')).otherwise(body)
    closed = F.try_variant_get(F.try_parse_json(F.concat(
        F.lit("["), marked, F.lit(f',"{_END}"]'))), "$", "array<variant>")

    def complete(values: Column) -> Column:
        is_end = F.coalesce(F.try_variant_get(F.get(values, 1), "$", "string") == _END, F.lit(False))
        return F.when((F.size(values) == 2) & is_end,
                      F.try_variant_get(F.get(values, 0), "$", "array<variant>"))

    # By way of an array of one, so that the body is parsed once.
    return F.get(F.transform(F.array(closed), complete), 0)


def as_object(element: Column) -> Column:
    """A decoded element as ``map<string, variant>``; null if not an object."""
    return F.try_variant_get(element, "$", "map<string,variant>")


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def present(fields: Column, key: str) -> Column:
    """The key is present and not JSON null."""
    v = fields[key]
    return v.isNotNull() & ~F.is_variant_null(v)


def _is_marked(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string").startswith(_NUMBER_MARK)


def is_json_string(v: Column) -> Column:
    return (variant_type(v) == F.lit("STRING")) & ~_is_marked(v)


def is_json_number(v: Column) -> Column:
    t = variant_type(v)
    return (t == F.lit("BIGINT")) | t.startswith("DECIMAL") | ((t == F.lit("STRING")) & _is_marked(v))


def as_text(v: Column) -> Column:
    """A string's text, or a number as it was written."""
    return F.translate(F.try_variant_get(v, "$", "string"), _NUMBER_MARK, "")


def as_json(v: Column) -> Column:
    """The value as JSON text, numbers with the digits that they came with."""
    return F.regexp_replace(F.to_json(v), f'"{_NUMBER_MARK}([^"]*)"', "$1")


def is_number_value(v: Column) -> Column:
    """A JSON number, or a string holding a decimal number."""
    return is_json_number(v) | (is_json_string(v) & as_text(v).rlike(NUMERIC_TEXT))


def as_decimal(v: Column) -> Column:
    """The decimal value of a number or numeric text, rounded to 18 places; null where it
    has more than 20 digits before the point."""
    return as_text(v).try_cast("decimal(38,18)")


def local_time(v: Column) -> Column:
    """The written local date-time of a time string, any zone suffix dropped
    without conversion."""
    text = F.regexp_replace(as_text(v), ZONE_SUFFIX, "")
    return text.try_cast("timestamp_ntz")


def is_time_value(v: Column) -> Column:
    return is_json_string(v) & as_text(v).rlike(ISO_DATETIME) & local_time(v).isNotNull()


def missing_keys(fields: Column) -> Column:
    """Required keys absent from an element; all of them for a non-object."""
    required = F.array(*[F.lit(k) for k in REQUIRED_KEYS])
    return F.when(fields.isNull(), required).otherwise(
        F.array_except(required, F.map_keys(fields)))


def _violation(field: str, reason: Column, value: Column) -> Column:
    return F.when(
        reason.isNotNull(),
        F.struct(F.lit(field).alias("field"), reason.alias("reason"),
                 as_json(value).alias("value")),
    )


def domain_violations(fields: Column) -> Column:
    """``array<struct<field, reason, value>>`` of values the typed bronze
    columns cannot hold (nulls inside the array where a value is fine).

    Only present, non-null keys are checked.
    """
    return F.array(*[_violation(key, reason, fields[key]) for key, reason in _reasons(fields)])


def text_reason(v: Column) -> Column:
    """Why a present value cannot be a name column; null where it fits."""
    return F.when(~is_json_string(v), F.lit("not_text")).when(
        F.length(as_text(v)) > MAX_TEXT_LENGTH, F.lit("too_long"))


def number_reason(v: Column) -> Column:
    """Why a present value cannot be a measure; null where it fits.

    A number of 1e20 or more does not fit the column.  It is reported, never landed as null.
    """
    return F.when(~is_number_value(v), F.lit("not_number")).when(
        as_decimal(v).isNull(), F.lit("out_of_range"))


def rank_reason(v: Column) -> Column:
    """Why a present value cannot be a rank; null where it fits."""
    d = as_decimal(v)
    in_range = d.isNotNull() & (d == F.floor(d)) & d.between(SMALLINT_MIN, SMALLINT_MAX)
    return number_reason(v).when(~in_range, F.lit("out_of_range"))


def time_reason(v: Column) -> Column:
    """Why a present value cannot be a written date-time; null where it fits."""
    return F.when(~is_time_value(v), F.lit("bad_time"))


def _reasons(fields: Column) -> list[tuple[str, Column]]:
    """(key, reason) per checked key; the reason is null when the value fits."""
    rules = [(key, text_reason) for key in TEXT_KEYS]
    rules += [(key, number_reason) for key in NUMBER_KEYS]
    rules += [(RANK_KEY, rank_reason)] + [(key, time_reason) for key in TIME_KEYS]
    return [(key, F.when(present(fields, key), rule(fields[key]))) for key, rule in rules]


def has_domain_violation(fields: Column) -> Column:
    """True when any present value breaks its domain (no array is built)."""
    bad = F.lit(False)
    for item in _reasons(fields):
        bad = bad | F.coalesce(item[1].isNotNull(), F.lit(False))
    return bad


def typed_bronze_columns(fields: Column) -> list[Column]:
    """The 14 typed bronze columns of an accepted element."""
    cols = []
    for key in REQUIRED_KEYS:
        name = BRONZE_NAMES.get(key, key)
        v = fields[key]
        if key in TEXT_KEYS:
            cols.append(as_text(v).alias(name))
        elif key == RANK_KEY:
            cols.append(as_decimal(v).try_cast("smallint").alias(name))
        elif key in TIME_KEYS:
            cols.append(local_time(v).alias(name))
        else:
            cols.append(as_decimal(v).alias(name))
    return cols
