"""What written tables take on disk: compressed files, with rows that share their climate side by side."""

from __future__ import annotations

import glob
import random
from itertools import groupby

import pytest

from conftest import write_tables
from droughtlens.plans import integrated as pi
from droughtlens.session import work_dir

COUNTIES = ["Kwale", "Embu", "Lamu", "Garissa"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Reports of four counties in random order, with two years of climate; made up for the tests."""
    draw = random.Random(5)
    reports = [(i, 1, draw.choice(COUNTIES), draw.choice((2016, 2017)), draw.choice(("Feb", "Jul")), None, float(i % 50), 1.0, 2.0, 3.0, None, None)
               for i in range(2000)]
    months = [(c, y, m) for c in COUNTIES for y in (2015, 2016, 2017) for m in range(1, 13)]
    return write_tables(spark, str(tmp_path_factory.mktemp("tables")), {
        "nutrition_reports": reports, "county_zones": [(c, "Arid ASAL") for c in COUNTIES],
        "weather_monthly": [(*k, 20.0, draw.random() * 90) for k in months],
        "climate_indices": [(*k, None, None, *[draw.random() for _ in range(5)], 40.0) for k in months]})


def _periods(rows):
    return [key for key, _ in groupby((r.county, r.year, r.assessment_month_std) for r in rows)]


def test_stored_table_keeps_a_period_together(spark, tables):
    table = pi.integrated_assessment_table(spark, tables)
    for file in table.inputFiles():
        periods = _periods(spark.read.parquet(file).collect())
        assert len(periods) == len(set(periods))
    assert table.count() == 2000
    written = glob.glob(f"{work_dir(spark)}/integrated_assessments_csv/*/part-*")
    assert written and all(file.endswith(".csv.gz") for file in written)


def test_csv_export_is_compressed_and_keeps_a_period_together(spark, tables):
    export = pi.integrated_csv_export(spark, tables)
    files = export.inputFiles()
    assert files and all(file.endswith(".csv.gz") for file in files)
    for file in files:
        periods = _periods(spark.read.option("header", True).csv(file).collect())
        assert len(periods) == len(set(periods))
    assert export.count() == 2000


def test_only_numbered_columns_are_stored(spark, tables):
    known = set(glob.glob(f"{work_dir(spark)}/numbered_rows/*"))
    assert pi.numbered_assessments(spark, tables).count() == 2000
    (new,) = set(glob.glob(f"{work_dir(spark)}/numbered_rows/*")) - known
    assert len(spark.read.parquet(new).columns) < 12


def test_counted_stage_keeps_a_period_together(spark, tables):
    known = set(glob.glob(f"{work_dir(spark)}/integrated_assessments/*"))
    pi.study_stage_counts(spark, tables)
    (new,) = set(glob.glob(f"{work_dir(spark)}/integrated_assessments/*")) - known
    for file in spark.read.parquet(new).inputFiles():
        periods = _periods(spark.read.parquet(file).collect())
        assert len(periods) == len(set(periods))
