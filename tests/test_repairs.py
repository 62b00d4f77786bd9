"""Dirty dates, repeated page contexts, refused deletes and stream folders, on made-up rows."""

import datetime as dt
import json
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from invsync.functions import parse_instant
from invsync.plans import forecast


def test_only_full_dates_are_instants(spark):
    texts = ["12:30:00", "2024", "2024-05", "2024-05-06", " 2024-05-06T07:08:09+02:00", "not set", None]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_instant("t").cast("string")).collect()]
    assert found == [None, None, None, "2024-05-06 00:00:00", "2024-05-06 05:08:09", None, None]


def test_order_in_the_far_future_changes_no_forecast(spark):
    weeks = [("t", "p", dt.date(2025, 12, 1), 10.0), ("t", "p", dt.date(2025, 12, 22), 20.0)]
    schema = "tenant_id string, productNumber string, week date, quantity double"
    plain = forecast.demand_forecast(spark.createDataFrame(weeks, schema)).orderBy("horizon").collect()
    assert plain == forecast.demand_forecast(spark.createDataFrame([*weeks, ("t", "p", dt.date(2199, 1, 7), 5.0)], schema)).orderBy("horizon").collect()


def test_infinite_total_has_no_band(spark):
    rows = spark.createDataFrame([(float("inf"),), (3.0,), (None,)], "v double").select(forecast._band(F.col("v"))).collect()
    assert [r[0] for r in rows] == [None, 2, None]
