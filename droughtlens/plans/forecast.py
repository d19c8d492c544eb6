"""Early warning: caseloads of an assessment, forecast from what is known before it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from droughtlens.functions import safe_divide
from droughtlens.operators.seasons import align_seasons
from droughtlens.plans.study import Study
from droughtlens.session import stored

# Weight of the assumption that a caseload stays at its usual level, in assessments.
PRIOR = 20.0
SIGNALS = ("general", "before", "rain", "vegetation")


def assessment_cases(s: Study) -> DataFrame:
    """One row per county and assessment with its reports and what was known before it.

    ``usual`` is the mean caseload per report of the same month in earlier years. The signals
    say how the county's assessment before stood against its own usual level, and how the
    season's rainfall and vegetation stood against earlier years only; none is null.
    """
    key = ["county", "year", "assessment_month_std"]
    levels = s.prepared.where("assessment_month_std IS NOT NULL AND gam_caseload_6_59 IS NOT NULL").groupBy(*key).agg(
        F.count("*").alias("reports"), F.sum("gam_caseload_6_59").alias("total"))
    earlier_seasons = Window.partitionBy("county", "rainy_season").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    climate = align_seasons(s.seasonal.withColumns({
        "rain": safe_divide("total_rainfall", F.avg("total_rainfall").over(earlier_seasons)) - 1,
        "vegetation": (F.col("mean_vci") - F.avg("mean_vci").over(earlier_seasons)) / 100,
    }), s.cfg).select("county", F.col("assessment_year").alias("year"), F.col("assessment_month").alias("assessment_month_std"),
                      "county_type", "rain", "vegetation")
    same_month = Window.partitionBy("county", "assessment_month_std").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("county").orderBy("year", "assessment_month_std").rowsBetween(Window.unboundedPreceding, -1)
    cases = climate.join(levels, key, "full_outer").withColumns({
        "actual": F.col("total") / F.col("reports"),
        "usual": safe_divide(F.sum("total").over(same_month), F.sum("reports").over(same_month)),
    }).withColumn("change", safe_divide("actual", "usual") - 1)
    bounded = {name: F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.coalesce(value, F.lit(0.0)))) for name, value in {
        "before": F.last("change", ignorenulls=True).over(before), "rain": F.col("rain"), "vegetation": F.col("vegetation")}.items()}
    return cases.withColumns(bounded | {"general": F.lit(1.0), "reports": F.coalesce("reports", F.lit(0))}).where(
        "county_type IS NOT NULL AND usual IS NOT NULL")


def fit_by_assessment(cases: DataFrame) -> DataFrame:
    """Weights of the signals for each assessment, fitted to the changes of all earlier ones.

    Each assessment is reduced to the sums that a least-squares fit needs. Only these come to
    the driver: some twenty numbers for each assessment of the calendar, whatever the number of counties.
    """
    pairs = [(a, b) for k, a in enumerate(SIGNALS) for b in SIGNALS[k:]]
    known = F.col("change").isNotNull()
    sums = cases.groupBy("year", "assessment_month_std").agg(
        *[F.sum(F.when(known, F.col(a) * F.col(b))).alias(f"{a}_{b}") for a, b in pairs],
        *[F.sum(F.when(known, F.col(a) * F.col("change"))).alias(f"{a}_change") for a in SIGNALS],
    ).orderBy("year", "assessment_month_std").collect()
    left, right, fitted = np.eye(len(SIGNALS)) * PRIOR, np.zeros(len(SIGNALS)), []
    for row in sums:
        fitted.append((row.year, row.assessment_month_std, *map(float, np.linalg.solve(left, right))))
        for a, b in pairs:
            i, j, value = SIGNALS.index(a), SIGNALS.index(b), row[f"{a}_{b}"] or 0.0
            left[i, j] += value
            left[j, i] = left[i, j]
        right += [row[f"{a}_change"] or 0.0 for a in SIGNALS]
    columns = ", ".join(f"w_{name} double" for name in SIGNALS)
    return cases.sparkSession.createDataFrame(fitted, f"year int, assessment_month_std int, {columns}")


def forecast_cases(s: Study) -> DataFrame:
    """``assessment_cases`` with their ``forecast``.

    The usual level is changed by the fitted signals. In a zone where such forecasts have so far
    missed by more than the usual level itself, the usual level is the forecast.
    """
    cases, time = stored(assessment_cases(s), "assessment_cases"), ["year", "assessment_month_std"]
    change = sum((F.col(name) * F.col(f"w_{name}") for name in SIGNALS), F.lit(0.0))
    changed = cases.join(F.broadcast(fit_by_assessment(cases)), time).withColumn(
        "changed", F.col("usual") * F.greatest(F.lit(0.0), 1 + change))
    gain = F.sum(F.abs(F.col("actual") - F.col("usual")) - F.abs(F.col("actual") - F.col("changed")))
    so_far = Window.partitionBy("county_type").orderBy(*time).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each zone and assessment.
    trusted = changed.groupBy("county_type", *time).agg(gain.alias("gain")).select(
        "county_type", *time, (F.coalesce(F.sum("gain").over(so_far), F.lit(0.0)) > 1e-6).alias("trusted"))
    return changed.join(trusted, ["county_type", *time]).withColumn(
        "forecast", F.round(F.when(F.col("trusted"), F.col("changed")).otherwise(F.col("usual")), 6))


def caseload_forecast(spark: SparkSession, base_path: str) -> DataFrame:
    """Mean GAM caseload per report of each county and assessment, forecast from earlier reports and climate.

    Assessments to come are included, as far as their season is known. ``actual`` is what was
    then reported. No forecast uses a report or climate month that is not older than its assessment.
    """
    return forecast_cases(Study(spark, base_path)).select(
        "county", "year", "assessment_month_std", "reports", "actual", "usual", "forecast")


def caseload_forecast_errors(spark: SparkSession, base_path: str) -> DataFrame:
    """Per zone, by how much forecasts of past assessments missed, beside the usual level's own error."""
    past = forecast_cases(Study(spark, base_path)).where("actual IS NOT NULL")
    return past.groupBy("county_type").agg(
        F.count("*").alias("assessments"), F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("usual") - F.col("actual"))).alias("usual_error"))
