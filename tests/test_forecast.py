"""Forecast against a brute-force restatement, and the risk score on made-up orders."""

import os

import pandas as pd
from pyspark.sql import functions as F

from invsync.plans import forecast
from invsync.sources.landed import read_landed


def test_forecast_equals_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    weekly = forecast.weekly_demand(read_landed(spark, root, "customer_orders"))
    got = forecast.demand_forecast(weekly, alpha=0.3, horizon=2).filter(F.col("horizon") == 1).toPandas()
    w = weekly.toPandas()
    expected = {}
    for (tenant, product), g in w.groupby(["tenant_id", "productNumber"]):
        end = pd.Timestamp("2025-12-29")
        series = {pd.Timestamp(k): v for k, v in zip(g["week"], g["quantity"])}
        start = min(series)
        weeks = pd.date_range(start, end, freq="7D")
        level, norm = 0.0, 0.0
        for i, week in enumerate(reversed(weeks)):
            level += 0.3 * 0.7**i * series.get(week, 0.0)
            norm += 0.3 * 0.7**i
        expected[(tenant, product)] = level / norm
    assert len(got) == len(expected)
    for r in got.itertuples():
        assert abs(r.forecast - expected[(r.tenant_id, r.productNumber)]) < 1e-6


def test_cancellation_risk_learns_from_finished_orders(spark):
    # Made-up orders: customer A always cancels, customer B never does.
    finished = spark.createDataFrame(
        [("t", f"o{i}", "Cancelled" if i % 2 == 0 else "Delivered", "A" if i % 2 == 0 else "B", 3, 2) for i in range(200)],
        "tenant_id string, orderNumber string, status string, customer string, value_band int, row_band int",
    )
    open_orders = spark.createDataFrame(
        [("t", "n1", "Incoming", "A", 3, 2), ("t", "n2", "Incoming", "B", 3, 2), ("t", "n3", "Processing", "C", 3, 2)],
        "tenant_id string, orderNumber string, status string, customer string, value_band int, row_band int",
    )
    risk = {r["orderNumber"]: r["risk"] for r in forecast.cancellation_risk(finished, open_orders).collect()}
    assert risk["n1"] > 0.8 > 0.2 > risk["n2"]
    assert 0.3 < risk["n3"] < 0.7


def test_forecast_volume_on_held_out_weeks(spark, data_dir):
    import datetime as dt

    root = os.path.join(data_dir, "sf0.1")
    weekly = forecast.weekly_demand(read_landed(spark, root, "customer_orders"))
    last = weekly.agg(F.max("week")).first()[0]
    cutoff = last - dt.timedelta(days=56)
    train = weekly.filter(F.col("week") <= cutoff)
    held_out = weekly.filter((F.col("week") > cutoff) & (F.col("week") <= cutoff + dt.timedelta(days=28)))
    predicted = forecast.demand_forecast(train, horizon=4, as_of=str(cutoff)).groupBy().sum("forecast").first()[0]
    actual = held_out.groupBy().sum("quantity").first()[0]
    assert abs(predicted - actual) <= 0.25 * actual


def test_risk_is_calibrated_on_held_out_orders(spark, data_dir):
    from invsync.plans.current import current_customer_orders

    root = os.path.join(data_dir, "sf0.1")
    orders = current_customer_orders(read_landed(spark, root, "customer_orders"), ["customerNumber", "totalPrice", "order_rows"])
    finished = forecast._features(orders).filter(F.col("status").isin(*forecast.FINISHED))
    fold = F.pmod(F.xxhash64("orderNumber"), F.lit(5))
    scored = forecast.cancellation_risk(finished.filter(fold != 0), finished.filter(fold == 0))
    r = scored.agg(F.avg("risk").alias("predicted"), F.avg((F.col("status") == "Cancelled").cast("double")).alias("observed")).first()
    assert abs(r["predicted"] - r["observed"]) <= 0.05
