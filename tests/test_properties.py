"""Properties that hold whatever the data or the partitioning."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from droughtlens.plans import climate as pc
from droughtlens.plans import integrated as pi
from oracle import data_dir


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(partitions=st.sampled_from([1, 3, 13, 64]))
def test_results_ignore_partition_count(spark, partitions):
    base = data_dir("sf0.001")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = _rows(pi.assessment_drought_features(spark, base))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        assert _rows(pi.assessment_drought_features(spark, base)) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_anomalies_are_standardized_and_flags_nest(spark):
    scores = pc.seasonal_drought_scores(spark, data_dir("odd")).collect()
    groups = {}
    for r in scores:
        groups.setdefault((r.county, r.rainy_season), []).append(r)
        if r.extreme_drought == 1:
            assert r.severe_drought == 1
        if r.severe_drought == 1:
            assert r.drought_occurred == 1
        if r.rainfall_anomaly is None:
            assert r.drought_category == "Normal" and r.drought_occurred is None
    checked = 0
    for rows in groups.values():
        z = [r.rainfall_anomaly for r in rows if r.rainfall_anomaly is not None]
        if len(z) >= 2 and len(z) == len(rows):
            mean = sum(z) / len(z)
            sd = math.sqrt(sum((v - mean) ** 2 for v in z) / (len(z) - 1))
            assert abs(mean) < 1e-9 and abs(sd - 1) < 1e-9
            checked += 1
    assert checked > 0


def test_cross_validation_ignores_partitioning(spark):
    from droughtlens.operators.models import cross_validate_ratio

    # Made-up grouped rows; folds come from a hash of the row key, so repartitioning
    # the input (and the shuffles) must not move a row to another fold.
    rows = [("Z", f"g{i % 5}", i, float((i * 7) % 11) / 3, float((i * 13) % 17) / 4 + (i % 5)) for i in range(120)]
    df = spark.createDataFrame(rows, "zone string, grp string, rid long, x double, y double")
    grid = (0.0, 0.5, 5.0)

    def scores(frame):
        return {r["lam"]: (r["n"], round(r["rmse"], 10))
                for r in cross_validate_ratio(frame, ["zone"], "grp", "y", ["x"], "rid", folds=4, grid=grid)}

    expected = scores(df.repartition(1))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        assert scores(df.repartition(7, "rid")) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
