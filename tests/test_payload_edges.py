"""Page decoding, validation and landing on hand-built pages.

Every page body below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coinmill import schemas
from coinmill.functions import payload as functions
from coinmill.plans import landing
from coinmill.plans.warehouse import Warehouse
from coinmill.session import fresh_folder
from coinmill.sources import pages as page_out
from coinmill.sources import payload

FETCHED = dt.datetime(2024, 1, 1, 12, 0, 0)


def quote(**over):
    base = {"id": "a", "symbol": "aaa", "name": "Alpha", "current_price": 100,
            "market_cap": 2000000000000, "market_cap_rank": 1, "total_volume": 35000000,
            "high_24h": 105.5, "low_24h": 95.25, "price_change_24h": -1.5,
            "price_change_percentage_24h": -1.47783, "ath": 200,
            "ath_date": "2023-03-14T07:10:36.635Z", "last_updated": "2024-01-01T10:00:00.123Z"}
    base.update(over)
    return base


def page(page_id, body, status=200, minute=0):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (page_id, 1, page_id, FETCHED + dt.timedelta(minutes=minute), status, text)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.QUOTE_PAGES)


def verdicts(spark, rows):
    q = payload.quarantine_rejected_pages(pages_df(spark, rows))
    return {r["page_id"]: r["reason"] for r in q.collect()}


def test_rejection_reasons_in_order(spark):
    missing = quote()
    del missing["ath"]
    rows = [
        page(1, [quote()]),
        page(2, [quote()], status=500),
        page(3, None, status=None),
        page(4, '[{"id": "a"'),
        page(5, {"error": "upstream timeout"}),
        page(6, [quote(), missing]),
        page(7, [quote(name="N" * 51)]),
        page(8, [quote(market_cap_rank=40000)]),
        page(9, [quote(current_price="abc")]),
        page(10, []),
        page(11, [quote(last_updated="yesterday")]),
        page(12, [quote(id=5)]),
        page(13, [1, 2]),
    ]
    assert verdicts(spark, rows) == {
        2: "fetch_failed", 3: "fetch_failed", 4: "not_array", 5: "not_array",
        6: "missing_key", 7: "bad_value", 8: "bad_value", 9: "bad_value",
        11: "bad_value", 12: "bad_value", 13: "missing_key"}


def test_nulls_extra_keys_and_text_numbers_land(spark):
    rows = [page(1, [quote(symbol=None, roi={"times": 1.5}, image="x",
                           market_cap="2000000000000", current_price=1.2e-7)])]
    landed = payload.land_pages(pages_df(spark, rows)).collect()
    assert len(landed) == 1
    r = landed[0]
    assert r["symbol"] is None and r["coin_id"] == "a"
    assert r["current_price"] == Decimal("0.000000120000000000")
    assert r["market_cap"] == Decimal("2000000000000")
    assert r["last_updated"] == dt.datetime(2024, 1, 1, 10, 0, 0, 123000)


@pytest.mark.parametrize("text", ["2024-01-01T10:00:00Z", "2024-01-01T10:00:00+02:00",
                                  "2024-01-01T10:00:00"])
def test_zone_suffix_is_dropped_without_conversion(spark, text):
    landed = payload.land_pages(pages_df(spark, [page(1, [quote(last_updated=text)])])).first()
    assert landed["last_updated"] == dt.datetime(2024, 1, 1, 10, 0, 0)


def test_domain_report_and_missing_keys(spark):
    no_ath = quote()
    del no_ath["ath"]
    rows = [page(1, [quote(name="Ä" * 51, market_cap_rank=1.5, total_volume="n/a"), no_ath, "x"])]
    df = pages_df(spark, rows)
    found = {(r["position"], r["field"]): (r["reason"], r["value"])
             for r in payload.check_column_domains(df).collect()}
    assert found == {(0, "name"): ("too_long", json.dumps("Ä" * 51, ensure_ascii=False)),
                     (0, "market_cap_rank"): ("out_of_range", "1.5"),
                     (0, "total_volume"): ("not_number", '"n/a"')}
    missing = {(r["position"], r["missing_key"])
               for r in payload.check_required_fields(df).collect()}
    assert (1, "ath") in missing and len([m for m in missing if m[0] == 2]) == 14


def test_decode_keeps_values_and_positions(spark):
    items = [quote(), quote(id="b", roi={"a": [1, 2]}), "text", 3.5]
    rows = [page(1, items), page(1, items), page(2, [])]
    out = sorted(payload.decode_payload(pages_df(spark, rows)).collect(),
                 key=lambda r: r["position"])
    assert [r["position"] for r in out] == [0, 1, 2, 3]
    assert [json.loads(r["element"]) for r in out] == items


def test_landing_ids_rise_and_redelivery_lands_once(spark):
    wh = Warehouse(spark, fresh_folder(spark, "landing-test"))
    rows = [page(2, [quote(id="x"), quote(id="y")], minute=1), page(1, [quote(id="z")]),
            page(2, [quote(id="x"), quote(id="y")], minute=1), page(3, [quote(id="q")], status=429)]
    landing.land(wh, pages_df(spark, rows))
    landing.land(wh, pages_df(spark, rows))
    landed = sorted(wh.bronze().collect(), key=lambda r: r["id"])
    assert [(r["page_id"], r["position"], r["coin_id"]) for r in landed] == [
        (1, 0, "z"), (2, 0, "x"), (2, 1, "y")]
    assert len({r["id"] for r in landed}) == 3
    assert [r["page_id"] for r in wh.quarantined_pages().collect()] == [3]


def test_pages_from_bronze_round_trip(spark):
    rows = [quote(id=f"c{i}", name=f"Coin {i}", price_change_24h=None) for i in range(45)]
    landed = payload.land_pages(pages_df(spark, [page(1, rows)]))
    bronze = landed.drop("page_id", "position")
    out = page_out.pages_from_bronze(bronze).orderBy("page").collect()
    assert [r["n_objects"] for r in out] == [20, 20, 5]
    again = payload.land_pages(pages_df(spark, [
        page(10 + r["page"], r["body"]) for r in out]))
    cols = [c for c in bronze.columns if c != "id"]
    assert sorted(tuple(r) for r in again.select(*cols).collect()) == sorted(
        tuple(r) for r in bronze.select(*cols).collect())
    assert '"price_change_24h":null' in out[0]["body"]


def test_landing_stopped_before_its_commit_is_invisible_and_retaken(spark):
    wh = Warehouse(spark, fresh_folder(spark, "landing-stop"))
    rows = [page(1, [quote(id="z")]), page(2, [quote(id="x"), quote(id="y")], minute=1)]
    # A landing that wrote its bronze rows and stopped before committing.
    stopped = wh.begin_landing()
    wh.append_bronze(payload.land_pages(pages_df(spark, rows)).drop(), stopped)
    assert wh.bronze().count() == 0
    landing.land(wh, pages_df(spark, rows))
    landed = wh.bronze().collect()
    assert sorted(r["coin_id"] for r in landed) == ["x", "y", "z"]
    assert len({r["id"] for r in landed}) == 3


def test_only_complete_arrays_parse(spark):
    bodies = ['[{"a":1}] x', "[1][2]", "[1],[2]", "[1]]", "[1", "", '{"a":1}', "null", None,
              '[{"a":1,"a":2}]', ' [1, 2] ', "[]", '["~end~"]']
    frame = spark.createDataFrame([(b,) for b in bodies], "body string")
    sizes = [r[0] for r in frame.select(F.size(functions.parse_array(F.col("body")))).collect()]
    assert [n if n is not None and n >= 0 else None for n in sizes] == [None] * 10 + [2, 0, 1]


NUMBERS = ["1.23456789012345678901e10", "0.000000000000000001", "-12345678901234567890.123456789012345678",
           "123456789012345678901234567890123456789012", "1e400", "-0.0", "1E+5", "2.50", "0", "-7e-3"]


def test_decoded_numbers_keep_every_digit(spark):
    body = '[{"n": [' + ", ".join(NUMBERS) + '], "text": "a, 1.50: \\"2.50\\\\", "3": "4e2"}, 5.10]'
    first, second = payload.decode_payload(pages_df(spark, [page(1, body)])).orderBy("position").collect()
    read = json.loads(first["element"], parse_float=str, parse_int=str)
    assert read == {"n": NUMBERS, "text": 'a, 1.50: "2.50\\', "3": "4e2"}
    assert second["element"] == "5.10"


def test_faulty_numbers_are_not_repaired(spark):
    bodies = ["[007]", "[1.]", "[+1]", "[.5]", "[1e]", "[-]", "[1 2]", '[1"a"]', "[{1: 2}]", "[{12 : 2}]",
              "[0x1F]", "[1abc]", "[NaN]", "[-Infinity]", '["a" 1]', '["open, 1]', "[1e5.3]"]
    frame = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert frame.where(functions.parse_array(F.col("body")).isNotNull()).collect() == []


def test_measures_land_exactly_or_not_at_all(spark):
    written = {"current_price": "1.234567890123456789e3", "market_cap": "99999999999999999999.123456789012345678",
               "total_volume": '"35000000.1234567890123456785"', "high_24h": "0.1234567890123456784",
               "low_24h": "-1e-18"}
    body = json.dumps([quote(**dict.fromkeys(written, "@"))])
    for text in written.values():
        body = body.replace('"@"', text, 1)
    row = payload.land_pages(pages_df(spark, [page(1, body)])).first()
    assert [row[c] for c in written] == [Decimal(d) for d in (
        "1234.567890123456789", "99999999999999999999.123456789012345678",
        "35000000.123456789012345679", "0.123456789012345678", "-0.000000000000000001")]
    # No column holds these, so their page is rejected and the value reported.
    large = [page(n, json.dumps([quote(ath="@")]).replace('"@"', text)) for n, text in enumerate(
        ["1e20", "1e25", '"1e400"', "123456789012345678901234567890123456789012"])]
    assert verdicts(spark, large) == dict.fromkeys(range(4), "bad_value")
    found = payload.check_column_domains(pages_df(spark, large)).orderBy("page_id").collect()
    assert [(r["field"], r["reason"], r["value"]) for r in found] == [("ath", "out_of_range", text) for text in (
        "1e20", "1e25", '"1e400"', "123456789012345678901234567890123456789012")]


def test_long_bodies_decode(spark):
    items = [quote(id=f"c{i}", roi={"n": [i] * 200}) for i in range(2_000)]
    frame = pages_df(spark, [page(1, items), page(2, ["x" * 500_000, 1])])
    assert payload.decode_payload(frame).count() == 2_002


def test_rank_given_as_text_lands(spark):
    frame = spark.createDataFrame([('["5.0", "1e2", 7, null]',)], "body string").select(
        F.explode(functions.parse_array(F.col("body"))).alias("v"))
    ranks = frame.select(functions.as_decimal(F.col("v")).try_cast("smallint")).collect()
    assert [r[0] for r in ranks] == [5, 100, 7, None]
