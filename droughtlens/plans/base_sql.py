"""Shared stages of the study written as DuckDB SQL, used as independent references.

Each query's reference SQL is ``WITH <STAGES> SELECT ...`` over views named after
the input tables. The SQL spells each definition out plainly (calendar grid, LAG
window, two separate left joins) rather than using the Spark plans' shortcuts, so
agreement between the two checks the shortcuts too.
"""

from __future__ import annotations


def clean_sql(x: str) -> str:
    """DuckDB expression cleaning a county name (the same rule as ``clean_name``)."""
    trimmed = (
        f"regexp_replace(replace(regexp_replace({x}, '[-/_]', ' ', 'g'), '''', ''), "
        r"'^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')"
    )
    return (
        "(SELECT array_to_string(list_transform(range(1, length(t) + 1), lambda i: "
        r"CASE WHEN i = 1 OR NOT regexp_matches(substr(t, i - 1, 1), '[\p{L}\p{M}]') "
        "THEN upper(substr(t, i, 1)) ELSE lower(substr(t, i, 1)) END), '') "
        f"FROM (SELECT {trimmed} AS t))"
    )


def nan_null(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


MONTH_CASE = """CASE month
      WHEN 'Jan' THEN 1 WHEN 'January' THEN 1 WHEN 'Feb' THEN 2 WHEN 'February' THEN 2
      WHEN 'Mar' THEN 3 WHEN 'March' THEN 3 WHEN 'Apr' THEN 4 WHEN 'April' THEN 4
      WHEN 'May' THEN 5 WHEN 'Jun' THEN 6 WHEN 'June' THEN 6 WHEN 'Jul' THEN 7 WHEN 'July' THEN 7
      WHEN 'Aug' THEN 8 WHEN 'August' THEN 8 WHEN 'Sep' THEN 9 WHEN 'September' THEN 9
      WHEN 'Oct' THEN 10 WHEN 'October' THEN 10 WHEN 'Nov' THEN 11 WHEN 'November' THEN 11
      WHEN 'Dec' THEN 12 WHEN 'December' THEN 12 ELSE month_num END"""


def band_sql(x: str) -> str:
    return f"""CASE WHEN {x} < -2 THEN 'Extreme Drought' WHEN {x} < -1.5 THEN 'Severe Drought'
      WHEN {x} < -1 THEN 'Moderate Drought' WHEN {x} < -0.5 THEN 'Mild Drought'
      WHEN {x} > 1.5 THEN 'Extreme Wet' WHEN {x} > 1 THEN 'Very Wet' WHEN {x} > 0.5 THEN 'Wet'
      ELSE 'Normal' END"""


def trailing_sql(x: str, k: int, how: str) -> str:
    w = f"(PARTITION BY county ORDER BY year, month ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count(*) OVER {w} = {k} AND count({x}) OVER {w} = {k} THEN {how}({x}) OVER {w} END"


def pearson_sql(x: str, y: str) -> str:
    return f"(regr_sxy({y}, {x}) / nullif(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0))"


STAGES = f"""
weather_rows AS (
  SELECT county AS raw_county, {clean_sql('county')} AS county, year, month,
         {nan_null('mean_temp')} AS mean_temp, {nan_null('total_precip')} AS total_precip
  FROM weather_monthly),
weather_clean AS (
  SELECT * FROM (SELECT DISTINCT county, year, month, mean_temp, total_precip FROM weather_rows)
  QUALIFY count(*) OVER (PARTITION BY county, year, month) = 1),
weather_grid AS (
  SELECT c.county, y.range::INT AS year, m.range::INT AS month
  FROM (SELECT DISTINCT county FROM weather_rows) c, range(1950, 2025) y, range(1, 13) m),
dense_weather AS (
  SELECT g.county, g.year, g.month,
         lag(w.mean_temp) OVER (PARTITION BY g.county ORDER BY g.year, g.month) AS temp,
         lag(w.total_precip) OVER (PARTITION BY g.county ORDER BY g.year, g.month) AS total_precip
  FROM weather_grid g LEFT JOIN weather_clean w
    ON g.county IS NOT DISTINCT FROM w.county AND g.year = w.year AND g.month = w.month),
index_rows AS (
  SELECT county AS raw_county, {clean_sql('county')} AS county, year, month,
         {nan_null('mean_temp_celsius')} AS mean_temp_celsius, {nan_null('mean_precip')} AS mean_precip,
         {nan_null('mean_spei01')} AS mean_spei01, {nan_null('mean_spei02')} AS mean_spei02,
         {nan_null('mean_spei03')} AS mean_spei03, {nan_null('mean_spei06')} AS mean_spei06,
         {nan_null('ndvi')} AS ndvi, {nan_null('vci')} AS vci
  FROM climate_indices),
index_clean AS (
  SELECT * FROM (SELECT DISTINCT * EXCLUDE (raw_county) FROM index_rows WHERE year BETWEEN 2015 AND 2024)
  QUALIFY count(*) OVER (PARTITION BY county, year, month) = 1),
panel AS (
  SELECT i.county, z.zone AS county_type, i.year, i.month,
         CASE WHEN i.month BETWEEN 1 AND 12 THEN
           ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][i.month] END AS month_name,
         i.mean_spei01, i.mean_spei02, i.mean_spei03, i.mean_spei06, i.ndvi, i.vci,
         d.temp, d.total_precip
  FROM index_clean i JOIN county_zones z ON i.county = z.county
  LEFT JOIN dense_weather d ON d.county = i.county AND d.year = i.year AND d.month = i.month),
trailing_base AS (
  SELECT *,
    {trailing_sql('total_precip', 3, 'sum')} AS rainfall_3m,
    {trailing_sql('total_precip', 6, 'sum')} AS rainfall_6m,
    {trailing_sql('total_precip', 9, 'sum')} AS rainfall_9m,
    {trailing_sql('total_precip', 12, 'sum')} AS rainfall_12m,
    {trailing_sql('temp', 3, 'avg')} AS temp_3m, {trailing_sql('temp', 6, 'avg')} AS temp_6m,
    {trailing_sql('ndvi', 3, 'avg')} AS ndvi_3m, {trailing_sql('ndvi', 6, 'avg')} AS ndvi_6m,
    {trailing_sql('vci', 3, 'avg')} AS vci_3m, {trailing_sql('vci', 6, 'avg')} AS vci_6m,
    {trailing_sql('mean_spei03', 3, 'avg')} AS spei03_3m, {trailing_sql('mean_spei06', 3, 'avg')} AS spei06_3m,
    (total_precip < 0.25 * avg(total_precip) OVER (PARTITION BY county))::INT AS low_rain
  FROM panel),
trailing_ind AS (
  SELECT *, ({trailing_sql('low_rain', 6, 'sum')})::BIGINT AS low_rain_months_6m FROM trailing_base),
seasonal AS (
  SELECT county, county_type, year,
         CASE WHEN month IN (3, 4, 5) THEN 'MAM' ELSE 'OND' END AS rainy_season,
         coalesce(sum(total_precip), 0)::DOUBLE AS total_rainfall,
         avg(total_precip) AS mean_rainfall, max(total_precip) AS max_rainfall, min(total_precip) AS min_rainfall,
         stddev_samp(total_precip) / nullif(avg(total_precip), 0) AS rainfall_cv,
         avg(temp) AS mean_temp, max(temp) AS max_temp, min(temp) AS min_temp, max(temp) - min(temp) AS temp_range,
         avg(ndvi) AS mean_ndvi, max(ndvi) AS max_ndvi, min(ndvi) AS min_ndvi,
         avg(vci) AS mean_vci, min(vci) AS min_vci,
         avg(mean_spei01) AS mean_spei01, avg(mean_spei02) AS mean_spei02,
         avg(mean_spei03) AS mean_spei03, avg(mean_spei06) AS mean_spei06,
         avg(mean_spei03) AS min_spei03,
         count(*) AS n_months
  FROM panel WHERE month IN (3, 4, 5, 10, 11, 12)
  GROUP BY county, county_type, year, rainy_season),
baselines AS (
  SELECT *,
    avg(total_rainfall) OVER g AS rainfall_ltm, stddev_samp(total_rainfall) OVER g AS rainfall_sd,
    avg(mean_temp) OVER g AS temp_ltm, stddev_samp(mean_temp) OVER g AS temp_sd,
    avg(mean_ndvi) OVER g AS ndvi_ltm, stddev_samp(mean_ndvi) OVER g AS ndvi_sd,
    avg(mean_vci) OVER g AS vci_ltm
  FROM seasonal WINDOW g AS (PARTITION BY county, rainy_season)),
anomalies AS (
  SELECT *,
    (total_rainfall - rainfall_ltm) / nullif(rainfall_sd, 0) AS rainfall_anomaly,
    (mean_temp - temp_ltm) / nullif(temp_sd, 0) AS temp_anomaly,
    (mean_ndvi - ndvi_ltm) / nullif(ndvi_sd, 0) AS ndvi_anomaly,
    mean_vci - vci_ltm AS vci_anomaly,
    total_rainfall / nullif(rainfall_ltm, 0) * 100 AS rainfall_pct_normal,
    mean_ndvi / nullif(ndvi_ltm, 0) * 100 AS ndvi_pct_normal
  FROM baselines),
scored AS (
  SELECT *,
    {band_sql('rainfall_anomaly')} AS drought_category,
    {band_sql('mean_spei03')} AS spei_category,
    (rainfall_anomaly < -1)::INT AS drought_occurred,
    (rainfall_anomaly < -1.5)::INT AS severe_drought,
    (rainfall_anomaly < -2)::INT AS extreme_drought,
    (mean_vci < 35)::INT AS veg_stress
  FROM anomalies),
aligned AS (
  SELECT *, year AS climate_year,
    CASE WHEN rainy_season = 'OND' THEN year + 1 ELSE year END AS assessment_year,
    CASE WHEN rainy_season = 'MAM' THEN 7 ELSE 2 END AS assessment_month
  FROM scored),
snap AS (
  SELECT county, year AS assessment_year, CASE WHEN month = 1 THEN 2 ELSE 7 END AS assessment_month,
    total_precip AS current_rainfall, temp AS current_temp, ndvi AS current_ndvi, vci AS current_vci,
    rainfall_3m, rainfall_6m, rainfall_9m, rainfall_12m, temp_3m, temp_6m,
    ndvi_3m, ndvi_6m, vci_3m, vci_6m, spei03_3m, spei06_3m, low_rain_months_6m
  FROM trailing_ind WHERE month IN (1, 6)),
reports AS (
  SELECT report_id, facility_code, county AS raw_county, {clean_sql('county')} AS county, year, month, month_num,
    {nan_null('gam_caseload_6_59')} AS gam_caseload_6_59, {nan_null('sam_caseload_6_59')} AS sam_caseload_6_59,
    {nan_null('mam_caseload_6_59')} AS mam_caseload_6_59,
    {nan_null('pregnant_breastfeeding_women_caseload')} AS pregnant_breastfeeding_women_caseload
  FROM nutrition_reports),
kept AS (
  SELECT DISTINCT ON (report_id) * EXCLUDE (raw_county) FROM reports
  WHERE year BETWEEN 2016 AND 2025
    AND coalesce(county NOT IN ('Grand Total', 'Asal', 'Urban', 'Non Asal'), true)),
resolved AS (SELECT * REPLACE ({MONTH_CASE} AS month_num) FROM kept),
prepared AS (
  SELECT r.report_id, r.facility_code, r.county, z.zone AS county_type, r.year, r.month, r.month_num,
    CASE WHEN r.month_num IN (2, 3) THEN 'Post-Short-Rains' WHEN r.month_num = 7 THEN 'Post-Long-Rains'
         WHEN r.month_num = 8 THEN 'Post-Long-Rains-Late' ELSE 'Other' END AS assessment_period,
    CASE WHEN r.month_num IN (2, 3) THEN 'OND' WHEN r.month_num IN (7, 8) THEN 'MAM' END AS rainy_season_measured,
    CASE WHEN r.month_num IN (2, 3) THEN 2 WHEN r.month_num IN (7, 8) THEN 7 END AS assessment_month_std,
    CASE WHEN r.month_num BETWEEN 1 AND 12 THEN make_date(r.year, r.month_num, 15) END AS assessment_date,
    r.gam_caseload_6_59, r.sam_caseload_6_59, r.mam_caseload_6_59, r.pregnant_breastfeeding_women_caseload
  FROM resolved r LEFT JOIN county_zones z ON r.county = z.county),
step1 AS (
  SELECT p.*, a.* EXCLUDE (county, county_type, year, assessment_year, assessment_month, n_months,
                           temp_sd, ndvi_sd)
  FROM prepared p LEFT JOIN aligned a
    ON p.county = a.county AND p.year = a.assessment_year AND p.assessment_month_std = a.assessment_month
   AND p.county_type = a.county_type),
joined AS (
  SELECT s.*, c.* EXCLUDE (county, assessment_year, assessment_month)
  FROM step1 s LEFT JOIN snap c
    ON s.county = c.county AND s.year = c.assessment_year AND s.assessment_month_std = c.assessment_month),
integrated AS (
  SELECT *,
    concat_ws('_', coalesce(county, 'NA'), coalesce(year::VARCHAR, 'NA'), coalesce(month, 'NA')) AS record_id,
    sam_caseload_6_59 / nullif(gam_caseload_6_59, 0) AS sam_rate,
    mam_caseload_6_59 / nullif(gam_caseload_6_59, 0) AS mam_rate,
    sam_caseload_6_59 / nullif(sam_caseload_6_59 + mam_caseload_6_59, 0) AS sam_prop,
    concat_ws('_', coalesce(year::VARCHAR, 'NA'), coalesce(rainy_season, 'NA')) AS year_season,
    CASE WHEN (rainy_season = 'MAM' AND assessment_month_std = 7) OR (rainy_season = 'OND' AND assessment_month_std = 2)
         THEN 2 END AS months_since_season_end,
    CASE WHEN drought_occurred = 1 AND mean_spei03 < -1 AND veg_stress = 1 THEN 'Severe Multi-Indicator'
         WHEN drought_occurred = 1 AND (mean_spei03 < -1 OR veg_stress = 1) THEN 'Moderate Multi-Indicator'
         WHEN drought_occurred = 1 OR mean_spei03 < -1 OR veg_stress = 1 THEN 'Single Indicator'
         ELSE 'No Drought' END AS multi_indicator_drought
  FROM joined),
complete AS (SELECT * FROM integrated WHERE rainfall_anomaly IS NOT NULL)
"""


def with_stages(select: str) -> str:
    """A full reference query: the shared stages followed by ``select``."""
    return f"WITH {STAGES.strip()}\n{select.strip()}"
