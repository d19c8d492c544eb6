"""Traps of the analysis on small made-up tables: empty seasons, conflicts, subtotals, outsiders."""

from __future__ import annotations

import pytest

from conftest import write_tables
from droughtlens.plans import assessments as pa
from droughtlens.plans import climate as pc
from droughtlens.plans import integrated as pi


def _index_row(county, y, m, spei=0.0, vci=50.0):
    return (county, y, m, None, None, None, None, spei, None, 0.5, vci)


def _report(rid, county, y, month, num=None, gam=10.0):
    return (rid, 1, county, y, month, num, gam, 1.0, 2.0, 3.0, None, None)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    weather = []
    # Six years where Feb-Apr rain totals 100, except 2020 with none (it feeds MAM 2020).
    for y in range(2015, 2021):
        for m, rain in ((2, 50.0), (3, 25.0), (4, 25.0)):
            weather.append(("Kwale", y, m, 20.0, 0.0 if y == 2020 else rain))
    # A county whose MAM 2016 months have no rainfall reading at all.
    for m in (2, 3, 4):
        weather.append(("Embu", 2016, m, 21.0, None))
    # Two spellings of one month with different rain: a conflict; with equal values: not.
    weather += [("Lamu", 2016, 2, 20.0, 10.0), ("LAMU", 2016, 2, 20.0, 30.0),
                ("Lamu", 2016, 3, 20.0, 10.0), ("lamu", 2016, 3, 20.0, 10.0),
                ("Lamu", 2016, 3, 20.0, 10.0)]
    indices = [_index_row("Kwale", y, m) for y in range(2015, 2021) for m in (3, 4, 5)]
    indices += [_index_row("Embu", 2016, m) for m in (3, 4, 5)]
    indices += [_index_row("Lamu", 2016, m) for m in (3, 4)]
    reports = [
        _report(1, "GRAND TOTAL", 2018, "Jul", 7),
        _report(2, "Non-ASAL", 2018, "Jul", 7),
        _report(3, None, 2018, "Jul", 7),
        _report(4, "Outside Town", 2021, "Jul", 7),
        _report(5, "kwale", 2015, "Jul", 7),
        _report(6, "kwale", 2020, "Jul", 7),
        _report(6, "kwale", 2020, "Jul", 7),
        _report(7, "kwale", 2020, "feb", None),
    ]
    zones = [("Kwale", "Semi-Arid ASAL"), ("Embu", "Semi-Arid ASAL"), ("Lamu", "Semi-Arid ASAL")]
    return write_tables(spark, str(tmp_path_factory.mktemp("edges")), {
        "weather_monthly": weather, "climate_indices": indices, "nutrition_reports": reports, "county_zones": zones,
    })


def test_baseline_includes_later_years(spark, base):
    rows = {(r.county, r.year): r for r in pc.seasonal_drought_scores(spark, base).collect()
            if r.rainy_season == "MAM"}
    dry = rows[("Kwale", 2020)]
    assert dry.total_rainfall == 0
    assert dry.rainfall_anomaly == pytest.approx(-2.041241, abs=1e-6)
    assert dry.drought_category == "Extreme Drought"
    assert (dry.drought_occurred, dry.severe_drought, dry.extreme_drought) == (1, 1, 1)


def test_season_without_rain_reading(spark, base):
    row = [r for r in pc.seasonal_climate_aggregates(spark, base).collect() if r.county == "Embu"][0]
    assert row.total_rainfall == 0
    assert (row.mean_rainfall, row.max_rainfall, row.min_rainfall, row.rainfall_cv) == (None,) * 4
    assert row.n_months == 3


def test_conflicting_month_is_absent(spark, base):
    conflicts = pc.weather_key_conflicts(spark, base).collect()
    assert [(r.county, r.year, r.month, r.n_rows, r.raw_spellings) for r in conflicts] == [
        ("Lamu", 2016, 2, 2, 2)]
    panel = {(r.county, r.month): r for r in pc.monthly_climate_panel(spark, base).collect()}
    assert panel[("Lamu", 3)].total_precip is None  # lagged from the conflicting February
    assert panel[("Lamu", 4)].total_precip == 10.0  # identical copies of March count once


def test_subtotals_and_years_are_quarantined(spark, base):
    q = {r.report_id: r.reason for r in pa.report_quarantine(spark, base).collect()}
    assert q == {1: "subtotal", 2: "subtotal", 5: "year"}
    kept = {r.report_id: r for r in pa.prepared_assessments(spark, base).collect()}
    assert set(kept) == {3, 4, 6, 7}
    assert kept[4].county == "Outside Town" and kept[4].county_type is None
    assert kept[3].county is None
    assert kept[7].month_num is None and kept[7].assessment_date is None
    assert kept[7].assessment_period == "Other"


def test_outside_county_keeps_its_row(spark, base):
    rows = {r.report_id: r for r in pi.assessment_drought_features(spark, base).collect()}
    for rid in (3, 4):
        assert rows[rid].multi_indicator_drought == "No Drought"
        assert rows[rid].total_rainfall is None
    assert rows[6].total_rainfall == 0.0
    assert rows[6].multi_indicator_drought == "Single Indicator"


def test_profile_of_an_empty_table_counts_no_rows(spark, tmp_dir):
    folder = write_tables(spark, tmp_dir, {"nutrition_reports": [], "weather_monthly": [], "climate_indices": []})
    rows = pa.table_profile(spark, folder).collect()
    assert len(rows) == 3 and all((r.rows, r.distinct_keys) == (0, 0) for r in rows)
