"""Small hand-built inputs for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from coinmill import schemas

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def day(n: int, hour: int = 10) -> dt.datetime:
    return dt.datetime(2024, 1, n, hour, 0, 0)


def bronze_row(id_, coin="a", price=100, batch=1, updated=None, name=None, symbol=None,
               market_cap=2_000_000_000, rank=1, volume=35_000_000, high=None, low=None,
               change=Decimal("-1.5"), change_pct=Decimal("-1.4"), ath=200):
    """One market_raw row; unspecified measures take valid values."""
    def dec(v):
        return None if v is None else Decimal(str(v))

    price_d = dec(price)
    return (
        id_, coin, symbol if symbol is not None else (coin + coin if coin else None),
        name if name is not None else (coin.title() if coin else None),
        price_d, dec(market_cap), rank, dec(volume),
        dec(high) if high is not None else (price_d * Decimal("1.05") if price_d is not None else None),
        dec(low) if low is not None else (price_d * Decimal("0.95") if price_d is not None else None),
        dec(change), dec(change_pct), dec(ath),
        dt.datetime(2023, 3, 14, 7, 10, 36),
        updated if updated is not None else day(batch),
        dt.datetime(2024, 1, batch, 12, 0, 0),
    )


def bronze(spark, rows):
    return spark.createDataFrame(rows, schemas.MARKET_RAW)
