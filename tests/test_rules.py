"""Rule decisions on small made-up rows: bookmarks, fallbacks, change actions, commits."""

import datetime as dt

from pyspark.sql import functions as F
from invsync.operators.diff import MONEY, diff_snapshot
from invsync.operators.results import classify_results, commit_results
from invsync.schemas import LANDED


def test_actions_with_deletion_and_recreate(spark):
    ts = dt.datetime(2025, 1, 1)
    current = spark.createDataFrame(
        [
            ("t", "new", 1, 1.0, None),
            ("t", "new-cancelled", 1, 1.0, ts),
            ("t", "same", 1, 2.004, None),
            ("t", "changed", 1, 3.0, None),
            ("t", "cancelled", 1, 1.0, ts),
            ("t", "moved", 2, 1.0, None),
        ],
        "tenant_id string, remoteId string, supplier_id bigint, totalValue double, deleted_at timestamp",
    )
    snapshot = spark.createDataFrame(
        [
            (100, "t", "buyOrders", "same", 1, 2.0),
            (101, "t", "buyOrders", "changed", 1, 4.0),
            (102, "t", "buyOrders", "cancelled", 1, 1.0),
            (103, "t", "buyOrders", "moved", 1, 1.0),
            (104, "t", "buyOrders", "gone", 1, 1.0),
        ],
        "target_id bigint, tenant_id string, entity string, remoteId string, supplier_id bigint, totalValue double",
    )
    deleted = F.col("deleted_at").isNotNull()
    out = diff_snapshot(current, snapshot, "buyOrders", {"totalValue": MONEY}, skip_new=deleted, delete_when=deleted, recreate_on=("supplier_id", "supplier_id"))
    got = sorted((r["remoteId"], r["action"], r["target_id"]) for r in out.collect())
    assert got == sorted([
        ("new", "insert", None),
        ("new-cancelled", "skip", None),
        ("same", "unchanged", 100),
        ("changed", "update", 101),
        ("cancelled", "delete", 102),
        ("moved", "delete", 103),
        ("moved", "insert", None),
    ])


def test_replies_commit_successes_only(spark):
    t = dt.datetime(2025, 12, 1)
    results = spark.createDataFrame(
        [
            (1, "t", "products", "a", "delete", "DELETE", "/products/1", 404, "", None, t),
            (2, "t", "products", "b", "delete", "DELETE", "/products/2", 409, "", None, t),
            (3, "t", "products", "c", "insert", "POST", "/products", 201, '{"data": {"id": 9}}', 9, t),
            (4, "t", "products", "c", "insert", "POST", "/products", 500, "", None, t + dt.timedelta(hours=1)),
            (5, "t", "products", "d", "update", "PATCH", "/products/4", 200, "{}", None, t),
            (6, "t", "products", "zz", "delete", "DELETE", "/products/99", 204, "", None, t),
            (7, "t", "receiptLines", "r", "insert", "POST", "/receiptLines", 404, "", None, t),
            (8, "t", "products", "e", "update", "PATCH", "/products/5", 400, "x is not a valid address", None, t),
        ],
        LANDED["delivery_results"],
    )
    snapshot = spark.createDataFrame(
        [(1, "t", "products", "a"), (2, "t", "products", "b"), (4, "t", "products", "d")],
        "target_id bigint, tenant_id string, entity string, remoteId string",
    )
    got = {r["remoteId"]: (r["target_id"], r["state"]) for r in commit_results(snapshot, results).collect()}
    # A failed delete keeps the key, a later failure does not undo an insert, an unknown delete adds nothing.
    assert got == {"b": (2, "kept"), "c": (9, "inserted"), "d": (4, "updated")}
    outcome = {r["request_id"]: r["outcome"] for r in classify_results(results).collect()}
    assert outcome == {1: "tolerated", 2: "failed", 3: "accepted", 4: "failed", 5: "accepted", 6: "accepted", 7: "tolerated", 8: "tolerated"}


def test_jobs_state_dates_in_utc_whatever_the_session_zone(spark, data_dir):
    import os

    from invsync.plans import reports
    from tests.compare import assert_same, duck

    root = os.path.join(data_dir, "sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = reports.order_status_mix_job(spark, root)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert_same(df, duck(root, reports.ORDER_STATUS_MIX_SQL))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
