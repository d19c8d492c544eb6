"""The approximate queries stay within their stated error of the exact values."""

from __future__ import annotations

from conftest import write_tables
from droughtlens.plans import assessments as pa

REPORTS = 5001
FACILITIES = 3000


def test_approximate_median_and_facilities(spark, tmp_dir):
    # Made-up reports: caseloads 1 to 5001 in mixed order, from 3000 facilities.
    reports = [
        (i, i % FACILITIES, "Kwale", 2018, "Feb", 2, float(i * 2003 % REPORTS + 1), None, None, None, None, None)
        for i in range(REPORTS)
    ]
    folder = write_tables(spark, tmp_dir, {"nutrition_reports": reports, "county_zones": [("Kwale", "Urban")]})
    median = pa.approx_median_gam_by_county(spark, folder).first()
    assert median.n == REPORTS
    assert abs(median.approx_median - (REPORTS + 1) / 2) <= 1
    distinct = pa.approx_distinct_facilities(spark, folder).first()
    assert distinct.reports == REPORTS
    assert abs(distinct.facilities - FACILITIES) <= 0.05 * FACILITIES
