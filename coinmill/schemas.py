"""Typed schemas of every table the engine reads or writes.

Every read goes through one of these schemas, so no job ever infers types from
the data.  Monetary measures are kept as ``decimal(38,18)`` in bronze (the
provider's numbers rounded to 18 decimals) and as doubles in the silver fact.
All times are zone-less (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(38, 18)
TS = T.TimestampNTZType()

# The eight numeric payload measures, in payload order.
MEASURES = [
    "current_price",
    "market_cap",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percentage_24h",
    "ath",
]


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "smallint": T.ShortType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": TS,
    "decimal(38,18)": DEC,
}


def schema_of(spec: str) -> T.StructType:
    """Schema from "name type, ..." pairs (flat columns only), usable before a
    session exists."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()], True))
    return T.StructType(fields)


QUOTE_PAGES = schema_of(
    "page_id bigint, run_id bigint, page int, fetched_at timestamp_ntz, "
    "http_status int, body string"
)

MARKET_RAW = schema_of(
    "id bigint, coin_id string, symbol string, name_ string, "
    "current_price decimal(38,18), market_cap decimal(38,18), market_cap_rank smallint, "
    "total_volume decimal(38,18), high_24h decimal(38,18), low_24h decimal(38,18), "
    "price_change_24h decimal(38,18), price_change_percentage_24h decimal(38,18), "
    "ath decimal(38,18), ath_date timestamp_ntz, last_updated timestamp_ntz, "
    "ingestion_time timestamp_ntz"
)

FETCH_RUNS = schema_of(
    "run_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz, "
    "trigger_kind string, status string, stage_reached string, pages_fetched int, "
    "rows_fetched int, vs_currency string, per_page int, error_message string"
)

FACT_MARKET = schema_of(
    "id bigint, dim_id bigint, prices double, market_cap double, market_cap_rank smallint, "
    "total_volume double, high_24h double, low_24h double, price_change_24h double, "
    "price_change_percentage_24h double, ath decimal(38,18), ath_date timestamp_ntz, "
    "last_updated timestamp_ntz, ingestion_time timestamp_ntz, bronze_id bigint, "
    "load_id bigint"
)

ASSET_DIM = schema_of("id bigint, coin_id string, symbol string, name_ string")

OVERVIEW = schema_of(
    "coin_id string, symbol string, name_ string, current_prices double, "
    "market_cap double, market_cap_rank smallint, total_volume double, "
    "price_change_percentage_24h double, last_updated timestamp_ntz, "
    "refresh_time timestamp_ntz"
)

STATISTICS = schema_of(
    "coin_id string, symbol string, name_ string, average_price double, "
    "average_volume double, highest_price double, lowest_price double, "
    "average_market_cap double, price_volatility double, refresh_time timestamp_ntz"
)

# Bronze as landed from pages: the market_raw columns plus the page identity.
LANDED_BRONZE = schema_of(
    "id bigint, page_id bigint, position int, coin_id string, symbol string, name_ string, "
    "current_price decimal(38,18), market_cap decimal(38,18), market_cap_rank smallint, "
    "total_volume decimal(38,18), high_24h decimal(38,18), low_24h decimal(38,18), "
    "price_change_24h decimal(38,18), price_change_percentage_24h decimal(38,18), "
    "ath decimal(38,18), ath_date timestamp_ntz, last_updated timestamp_ntz, "
    "ingestion_time timestamp_ntz"
)

QUARANTINE = schema_of(
    "page_id bigint, run_id bigint, fetched_at timestamp_ntz, reason string, n_elements int"
)

REJECTED_QUOTES = schema_of(
    "page_id bigint, position int, fetched_at timestamp_ntz, reason string, element string"
)

FETCHED_IDS = schema_of(
    "source_page_id bigint, page_id bigint, run_id bigint, fetched_at timestamp_ntz"
)

FEED_PAGES = schema_of(
    "page_id bigint, fetched_at timestamp_ntz, http_status int, body string"
)

# Input tables by name, as stored in a data folder.
TABLES: dict[str, T.StructType] = {
    "quote_pages": QUOTE_PAGES,
    "feed_pages": FEED_PAGES,
    "market_raw": MARKET_RAW,
    "fetch_runs": FETCH_RUNS,
    "fact_market": FACT_MARKET,
    "asset_dim": ASSET_DIM,
    "overview_prior": OVERVIEW,
    "statistics_prior": STATISTICS,
}
