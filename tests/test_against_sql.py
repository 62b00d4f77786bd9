"""Each query against an independent DuckDB statement of its rules, on the sf0.01 tables."""

import pytest
from invsync.plans import reports
from tests.compare import assert_same, duck


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_blocked_scans_match_sql_for_any_block_width(spark, data_dir, width):
    import os

    from invsync.sources.landed import read_landed

    root = os.path.join(data_dir, "odd")
    late = reports.late_versions(read_landed(spark, root, "customer_orders"), width=width)
    assert_same(late, duck(root, reports.LATE_VERSIONS_SQL))
    history = reports.product_cost_history(read_landed(spark, root, "products"), width=width)
    assert_same(history, duck(root, reports.PRODUCT_COST_HISTORY_SQL))
