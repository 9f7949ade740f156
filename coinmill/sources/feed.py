"""Pages of the second market data source, judged and typed for the same bronze table.

Its quote objects name their keys differently, and the format has changed over time:
``price`` (a number) became ``priceUsd`` (text), and keys come and go.  A missing key
is therefore a null value, and keys that bronze has no column for are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinmill.functions import payload as P
from coinmill.functions.time import EPOCH
from coinmill.sources.payload import unique_pages

# Bronze column -> key of the feed.
TEXT_KEYS = {"coin_id": "slug", "symbol": "ticker", "name_": "title"}
NUMBER_KEYS = {"market_cap": "cap", "total_volume": "volume24h", "high_24h": "high",
               "low_24h": "low"}
RANK_KEY = "rank"
TIME_KEY = "updated"
# Milliseconds of the first and the last moment of years 1 to 9999.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def _price(fields: Column) -> Column:
    """The price in use: ``priceUsd``, or ``price`` where an object lacks that key."""
    return F.when(F.map_contains_key(fields, F.lit("priceUsd")), fields["priceUsd"]).otherwise(
        fields["price"])


def _millis(v: Column) -> Column:
    return P.as_decimal(v).try_cast("bigint")


def _time_reason(v: Column) -> Column:
    whole = P.is_json_number(v) & (P.as_decimal(v) == _millis(v)) & _millis(v).between(
        FIRST_MILLIS, LAST_MILLIS)
    return F.when(~F.coalesce(whole, F.lit(False)), F.lit("bad_time"))


def _has_bad_value(fields: Column) -> Column:
    rules = [(fields[key], P.text_reason) for key in TEXT_KEYS.values()]
    rules += [(fields[key], P.number_reason) for key in NUMBER_KEYS.values()]
    rules += [(_price(fields), P.number_reason), (fields[RANK_KEY], P.rank_reason),
              (fields[TIME_KEY], _time_reason)]
    bad = F.lit(False)
    for value, rule in rules:
        given = value.isNotNull() & ~F.is_variant_null(value)
        bad = bad | F.coalesce(given & rule(value).isNotNull(), F.lit(False))
    return bad


def with_verdict(pages: DataFrame) -> DataFrame:
    """Add ``elements``, ``n_elements`` and the first ``reason`` that rejects a page:
    fetch_failed, not_array, not_object or bad_value; null for a page that lands."""
    parsed = pages.withColumn("elements", P.parse_array(F.col("body")))
    objects = F.transform(F.col("elements"), P.as_object)
    failed = F.col("body").isNull() | ~F.coalesce(F.col("http_status") == 200, F.lit(False))
    reason = (
        F.when(failed, F.lit("fetch_failed"))
        .when(F.col("elements").isNull(), F.lit("not_array"))
        .when(F.exists(objects, lambda m: m.isNull()), F.lit("not_object"))
        .when(F.exists(objects, _has_bad_value), F.lit("bad_value"))
    )
    n_elements = F.when(F.col("elements").isNotNull(), F.size("elements")).cast("int")
    return parsed.withColumns({"n_elements": n_elements, "reason": reason})


def bronze_columns(fields: Column) -> list[Column]:
    """The typed bronze columns of an accepted element, in bronze order."""
    numbers = {name: P.as_decimal(fields[key]) for name, key in NUMBER_KEYS.items()}
    no_number, no_time = F.lit(None).cast("decimal(38,18)"), F.lit(None).cast("timestamp_ntz")
    updated = F.timestamp_add("MILLISECOND", _millis(fields[TIME_KEY]),
                              F.lit(EPOCH).cast("timestamp_ntz"))
    return [
        *[P.as_text(fields[key]).alias(name) for name, key in TEXT_KEYS.items()],
        P.as_decimal(_price(fields)).alias("current_price"),
        numbers["market_cap"].alias("market_cap"),
        P.as_decimal(fields[RANK_KEY]).try_cast("smallint").alias("market_cap_rank"),
        *[numbers[name].alias(name) for name in ["total_volume", "high_24h", "low_24h"]],
        *[no_number.alias(name) for name in ["price_change_24h", "price_change_percentage_24h",
                                             "ath"]],
        no_time.alias("ath_date"),
        updated.alias("last_updated"),
    ]


def quotes(pages: DataFrame) -> DataFrame:
    """The quotes of accepted pages, typed as in bronze, without landing them."""
    # A rejected page explodes to no row.  A filter on the reason would parse each body again.
    accepted = F.when(F.col("reason").isNull(), F.transform("elements", P.as_object))
    return with_verdict(unique_pages(pages)).select(
        "page_id", F.posexplode(accepted).alias("position", "fields"),
    ).select("page_id", "position", *bronze_columns(F.col("fields")))
