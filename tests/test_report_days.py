"""Days of order reports: which are incomplete, and pages fetched under differently written contexts."""

import json
from datetime import date, datetime, timedelta

import pandas as pd
import pytest

from invsync.plans import operations


def by_loop(pages, tenants, streams, start, end):
    """Every day of the window in turn, for every tenant and stream."""
    latest = {}
    for row in sorted(pages, key=lambda r: (r["fetched_at"], r["request_id"])):
        if row["status"] == 200:
            latest[row["tenant_id"], row["stream"], json.loads(row["context"]).get("day"), row["page"]] = row

    def complete(tenant, stream, day):
        ended, number, total = datetime.combine(day + timedelta(1), datetime.min.time()), 1, 1
        while number <= total:
            row = latest.get((tenant, stream, day.isoformat(), number))
            try:
                body = json.loads(row["body"]) if row else None
            except (TypeError, ValueError):
                return False
            if not isinstance(body, dict) or row["fetched_at"] < ended:
                return False
            if number == 1:
                total = (body.get("paginationInfo") or {}).get("totalPages") or 1
            number += 1
        return True

    found = []
    for tenant in tenants:
        for stream in streams:
            first = None
            for n in range((end - start).days + 2):
                day = start + timedelta(n)
                if day <= end and not complete(tenant, stream, day):
                    first = first or day
                elif first:
                    found.append((tenant, stream, first, day - timedelta(1), (day - first).days))
                    first = None
    return sorted(found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incomplete_days_equal_a_plain_loop(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    pages = pd.read_parquet(f"{root}/api_pages.parquet")
    pages = pages[pages.stream.isin(operations.REPORT_STREAMS)]
    if pages.fetched_at.dt.tz is not None:
        pages["fetched_at"] = pages.fetched_at.dt.tz_localize(None)
    tenants = sorted(pd.read_parquet(f"{root}/tenant_settings.parquet").tenant_id.unique())
    expected = by_loop(pages.to_dict("records"), tenants, operations.REPORT_STREAMS, date(2025, 1, 1), date(2026, 1, 1))
    found = sorted(tuple(row) for row in operations.incomplete_report_days_job(spark, root).collect())
    assert found == expected and len(found) >= 2 * len(tenants)


def report_page(request, day, page, items, total, fetched="2025-06-10", status=200):
    """A made-up report page."""
    body = json.dumps({"orderHeaderList": items, "paginationInfo": {"totalPages": total}})
    return request, "t1", "reports_order_headers", day, page, status, body, datetime.fromisoformat(fetched)
