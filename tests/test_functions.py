"""Column functions on small hand-made rows, including the odd cases landed data carries."""

import datetime as dt

from pyspark.sql import functions as F

from invsync.functions import blank_to_null, clamp_money, clean_name, int_text, lead_days, net_price, parse_instant, parse_nested, round2, trunc_long, truthy, valid_key
from invsync.functions.nested import json_objects, readable_nested
from invsync.operators.settings import warehouse_list


def one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("y")).first()["y"]


def test_round2_follows_exact_binary_value(spark):
    cases = {2.675: 2.67, 1.005: 1.0, -2.675: -2.67, 0.125: 0.12, 0.375: 0.38, -0.001: 0.0, 1e7 + 0.005: 10000000.01}
    for x, want in cases.items():
        assert one(spark, round2("x"), x, "x double") == want, x


def test_money_bounds(spark):
    assert one(spark, clamp_money("x"), 12_500_000.0, "x double") == 0.0
    assert one(spark, clamp_money("x"), float("nan"), "x double") == 0.0
    assert one(spark, clamp_money("x"), float("inf"), "x double") == 0.0
    assert one(spark, clamp_money("x"), -3.0, "x double") == 0.0
    assert one(spark, clamp_money("x"), None, "x double") == 0.0
    assert one(spark, clamp_money("x"), 9_999_999.99, "x double") == 9_999_999.99


def test_truncation_and_lead_days(spark):
    assert one(spark, trunc_long("x"), "-2.7") == -2
    assert one(spark, trunc_long("x"), "junk") is None
    for hours, days in {12.0: 0, 36.0: 2, 60.0: 2, 84.0: 4, 0.0: None, -5.0: None}.items():
        assert one(spark, lead_days(F.col("x")), hours, "x double") == days, hours


def test_net_price(spark):
    df = spark.createDataFrame([(125.0, 25.0), (10.0, None), (None, 12.0), (10.0, 0.0)], "p double, v double")
    got = [r[0] for r in df.select(net_price("p", "v")).collect()]
    assert got == [100.0, 10.0, 0.0, 10.0]


def test_instants(spark):
    utc = dt.timezone.utc
    want = {
        "2025-05-11T08:24:14+01:00": dt.datetime(2025, 5, 11, 7, 24, 14),
        "2025-10-03T07:59:58Z": dt.datetime(2025, 10, 3, 7, 59, 58),
        "2025-10-19T18:19:05.198+01:00": dt.datetime(2025, 10, 19, 17, 19, 5, 198000),
        "": None,
        "not set": None,
        "0000-00-00T00:00:00": None,
        "2025-02-30T10:00:00+01:00": None,
        "31-12-2024": None,
        "0001-01-01T00:00:00Z": None,
    }
    for text, expected in want.items():
        got = one(spark, parse_instant("x"), text)
        if expected is None:
            assert got is None, text
        else:
            assert got.replace(tzinfo=None) == expected, text
    assert utc


def test_keys_names_codes(spark):
    assert [one(spark, valid_key("x"), v) for v in (None, "", "nan", " 1", "NaN")] == [False, False, False, True, True]
    assert one(spark, blank_to_null("x"), " \t ") is None
    assert one(spark, blank_to_null("x"), " a ") == " a "
    assert one(spark, clean_name("x"), "a\r\nb" + "c" * 300) == ("a\nb" + "c" * 300)[:255]
    assert one(spark, int_text("x", "0"), "10.0") == "10"
    assert one(spark, int_text("x", "0"), None) == "0"
    assert [one(spark, truthy("x"), v) for v in ("YES", "1", "maybe", None, "False")] == [True, True, False, False, False]


def test_nested_text(spark):
    # Made-up stock rows in the shapes landed data takes.
    texts = {
        '[{"warehouse": "MAIN", "availableBalance": 1.5}, {"warehouse": "NORTH"}]': 2,
        '{"warehouse": "MAIN", "availableBalance": 2}': 1,
        "[{'warehouse': 'MAIN', 'availableBalance': -3.2}]": 1,
        "[]": 0,
        "n/a": 0,
        "{broken": 0,
        '[5, {"warehouse": "SOUTH"}, "x", null]': 1,
        None: 0,
    }
    for text, n in texts.items():
        assert len(one(spark, json_objects("x"), text)) == n, text
    rows = one(spark, parse_nested("x", "struct<warehouse:string, availableBalance:string>"), "[{'warehouse': 'MAIN', 'availableBalance': -3.2}]")
    assert rows[0]["warehouse"] == "MAIN" and float(rows[0]["availableBalance"]) == -3.2
    assert [one(spark, readable_nested("x"), v) for v in ("[]", "{'a': 1}", "7", "{broken", "n/a")] == [True, True, False, False, False]


def test_warehouse_list(spark):
    assert one(spark, warehouse_list(F.col("x")), " MAIN , NORTH,,") == ["MAIN", "NORTH"]
    assert one(spark, warehouse_list(F.col("x")), None) == []
