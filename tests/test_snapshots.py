"""Landed stream lookup and snapshot round trips."""

import os
import shutil
import tempfile

from invsync.sources.landed import find_stream, read_landed, read_stream
from invsync.sources.snapshots import export_csv_snapshot, import_csv_snapshot, read_snapshot, write_snapshot
from tests.compare import assert_same


def test_stream_lookup_is_exact_and_case_insensitive(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="landing-")
    src = os.path.join(data_dir, "sf0.01")
    shutil.copy(os.path.join(src, "product_supplier_agreements.parquet"), os.path.join(folder, "Product_Supplier_Agreements.parquet"))
    open(os.path.join(folder, "._supplier_agreements.parquet"), "w").close()
    assert find_stream(spark, folder, "supplier_agreements") is None
    assert find_stream(spark, folder, "links", ("product_supplier_agreements",)).endswith("Product_Supplier_Agreements.parquet")
    df = read_stream(spark, folder, "product_supplier_agreements")
    assert df.count() == read_landed(spark, src, "product_supplier_agreements").count()
    assert read_stream(spark, folder, "customer_orders") is None


def test_snapshot_versions_and_csv_round_trip(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    snap = read_landed(spark, src, "sync_snapshot")
    base = tempfile.mkdtemp(prefix="snapshots-")
    assert read_snapshot(spark, base).count() == 0
    assert write_snapshot(spark, snap, base) == 1
    assert write_snapshot(spark, snap.limit(0), base) == 2
    assert read_snapshot(spark, base).count() == 0
    exported = os.path.join(tempfile.mkdtemp(prefix="export-"), "snapshot.csv")
    export_csv_snapshot(snap, exported)
    assert_same(import_csv_snapshot(spark, exported), snap.toPandas())


def test_land_streams_writes_streams_then_bookmarks(spark, data_dir):
    from pyspark.sql import functions as F

    from invsync.functions import parse_instant
    from invsync.plans import operations

    root = os.path.join(data_dir, "sf0.01")
    out = tempfile.mkdtemp(prefix="landed-")
    marks = {(r["tenant_id"], r["stream"]): r["replication_key_value"] for r in operations.land_streams(spark, root, out).collect()}
    for stream, (job, key) in operations.LANDED_STREAMS.items():
        written = spark.read.parquet(os.path.join(out, stream, "v=000000000001"))
        assert written.count() == job(spark, root).count()
        if key:
            for r in written.groupBy("tenant_id").agg(F.max(parse_instant(key)).alias("m")).collect():
                assert marks[(r["tenant_id"], stream)] == r["m"]
    # A second run lands a new version beside the first.
    operations.land_streams(spark, root, out)
    assert os.path.isdir(os.path.join(out, "products", "v=000000000002"))
    assert os.path.isdir(os.path.join(out, "products", "v=000000000001"))
