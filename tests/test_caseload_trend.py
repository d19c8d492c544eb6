"""Yearly caseload trend per county and assessment month against a direct computation."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import write_tables
from droughtlens.plans import assessments as pa


def _report(rid, county, y, month, gam):
    return (rid, rid % 3, county, y, month, None, gam, 1.0, 2.0, 3.0, None, None)


@pytest.fixture(scope="module")
def trends(spark, tmp_path_factory):
    # Made-up reports: a rising county, a flat one, a county seen in a single year,
    # null caseloads, a null county, a repeated report and a subtotal row.
    reports = []
    rid = 0
    for y, values in ((2017, [10.0, 14.0]), (2018, [15.0, None]), (2019, [22.0, 18.0, 20.0]), (2021, [30.0])):
        for v in values:
            rid += 1
            reports.append(_report(rid, "Kwale", y, "July", v))
    for y in (2017, 2018, 2019):
        rid += 1
        reports.append(_report(rid, "Embu", y, "Feb", 8.0))
    reports.append(_report(100, "Lamu", 2020, "Jul", 5.0))
    reports.append(_report(101, "Lamu", 2021, "Jul", None))
    reports += [_report(102, None, 2018, "Jul", 4.0), _report(103, None, 2019, "Jul", 6.0)]
    reports += [_report(104, "Kwale", 2021, "Jul", 30.0)] * 2
    reports.append(_report(105, "Grand Total", 2019, "Jul", 999.0))
    base = write_tables(spark, str(tmp_path_factory.mktemp("trend")), {
        "nutrition_reports": reports, "county_zones": [("Kwale", "Semi-Arid ASAL"), ("Embu", "Semi-Arid ASAL")],
        "weather_monthly": [], "climate_indices": [],
    })
    return {(r.county, r.assessment_month_std): r for r in pa.county_caseload_trend(spark, base).collect()}


def test_rising_county_matches_least_squares(trends):
    r = trends[("Kwale", 7)]
    years = np.array([2017, 2018, 2019, 2021], dtype=float)
    means = np.array([12.0, 15.0, 20.0, 30.0])  # null caseload skipped, the repeated report counted once
    slope, _ = np.polyfit(years, means, 1)
    assert r.n_years == 4 and (r.first_year, r.last_year) == (2017, 2021)
    assert r.county_type == "Semi-Arid ASAL"
    assert r.mean_gam_per_report == pytest.approx(means.mean())
    assert r.slope_per_year == pytest.approx(slope)
    assert r.r_squared == pytest.approx(np.corrcoef(years, means)[0, 1] ** 2)
    assert r.pct_change_per_year == pytest.approx(100 * slope / means.mean())


def test_flat_single_year_and_null_groups(trends):
    flat = trends[("Embu", 2)]
    assert flat.slope_per_year == pytest.approx(0.0) and flat.r_squared is None
    single = trends[("Lamu", 7)]
    assert single.n_years == 1 and single.slope_per_year is None and single.county_type is None
    assert (single.first_year, single.last_year) == (2020, 2020)
    nameless = trends[(None, 7)]
    assert nameless.n_years == 2 and nameless.slope_per_year == pytest.approx(2.0)
    assert ("Grand Total", 7) not in trends
