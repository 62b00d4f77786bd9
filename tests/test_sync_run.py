"""Properties of a whole sync run with a test client that accepts every request."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F
from invsync.plans import sync


def accept_all(batch: pd.DataFrame) -> pd.DataFrame:
    """Test client: every request succeeds; a POST gets an id derived from its request key."""
    out = batch.copy()
    out["status"] = out["method"].map({"DELETE": 204, "POST": 201, "PATCH": 200}).astype("Int32")
    out["body"] = None
    out["target_id"] = out["request_key"].map(lambda k: int(k[:12], 16)).where(out["method"] == "POST").astype("Int64")
    return out


def test_second_run_sends_nothing_and_children_see_new_parents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    run = tempfile.mkdtemp(prefix="sync-test-")
    log, snap = sync.sync_all(spark, root, f"{run}/first", accept_all)
    counts = {(r["entity"], r["method"]): r["count"] for r in log.groupBy("entity", "method").count().collect()}
    assert counts[("products", "POST")] > 0
    # Links to products inserted in step 1 resolve in step 3 of the same run.
    inserted_products = log.filter((F.col("entity") == "products") & (F.col("method") == "POST")).select("tenant_id", F.col("remoteId").alias("p"))
    links = log.filter((F.col("entity") == "supplierProducts") & (F.col("method") == "POST")).withColumn("p", F.regexp_extract("remoteId", "^(.*)_[^_]*$", 1))
    assert links.join(inserted_products, ["tenant_id", "p"]).count() > 0
    # Each key gets one action, two when recreated (delete then insert).
    per_key = log.groupBy("entity", "tenant_id", "remoteId").agg(F.count(F.lit(1)).alias("n"), F.collect_set("method").alias("m"))
    assert per_key.filter((F.col("n") > 2) | ((F.col("n") == 2) & (F.size("m") != 2))).count() == 0
    second, _ = sync.sync_all(spark, root, f"{run}/second", accept_all, snapshot=snap)
    assert second.count() == 0


def fail_odd_inserts(batch: pd.DataFrame) -> pd.DataFrame:
    """Test client: inserts whose request key ends in an odd hex digit fail with 500; the rest succeed."""
    out = accept_all(batch)
    odd = (out["method"] == "POST") & out["request_key"].map(lambda k: int(k[-1], 16) % 2 == 1)
    out.loc[odd, "status"] = 500
    out.loc[odd, "target_id"] = None
    return out


def test_failed_requests_are_resent_and_committed_ones_are_not(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    run = tempfile.mkdtemp(prefix="sync-retry-")
    first, snap = sync.sync_all(spark, root, f"{run}/first", fail_odd_inserts)
    product_posts = first.filter((F.col("entity") == "products") & (F.col("method") == "POST"))
    failed = {r["remoteId"] for r in product_posts.filter(F.col("status") == 500).collect()}
    done = {r["remoteId"] for r in product_posts.filter(F.col("status") == 201).collect()}
    assert failed and done
    second, _ = sync.sync_all(spark, root, f"{run}/second", accept_all, snapshot=snap)
    resent = {r["remoteId"] for r in second.filter(F.col("entity") == "products").collect()}
    assert resent == failed
