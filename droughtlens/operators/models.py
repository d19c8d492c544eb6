"""Random-intercept linear model fitted from per-group sufficient statistics.

Model, per stratum (e.g. zone): y_ij = x_ijᵀβ + u_j + e_ij with u_j ~ N(0, τ²) per
group j (county) and e_ij ~ N(0, σ²). For a variance ratio λ = τ²/σ² every
quantity of the maximum-likelihood fit reduces to per-group sums:

    XᵀV⁻¹X ∝ Σ_j (S_xx,j − c_j s_x,j s_x,jᵀ),   c_j = λ / (1 + n_j λ)

and likewise for XᵀV⁻¹y and yᵀV⁻¹y. Spark computes the per-group sums in one
partial aggregate over the rows, then evaluates a grid of λ values against the
(small) group table in one more aggregate; only strata × grid × p² numbers come
back, and the driver solves the p × p systems and picks the λ of highest profile
likelihood. The work on rows is one pass whatever the row count or group skew.

The operators accept either rows or *cells*: rows that share the stratum, group
and covariate values collapsed to their count ``_n`` and the power sums ``_sy``,
``_syy``, ``_sy3``, ``_sy4`` of the response (:func:`reduce_to_cells`). A raw row is a
cell of one. When covariates are constant over many rows (climate features of a
county and season), the cells are far fewer than the rows, and a table that
several fits read can be checkpointed at the size of the cells.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

# Variance ratios tried: 0 (no group effect) and a log-spaced grid from 1e-4 to 1e4.
RATIO_GRID = (0.0,) + tuple(10 ** (k / 8) for k in range(-32, 33))


def _pairs(p: int):
    return [(a, b) for a in range(p) for b in range(a, p)]


CELL_MOMENTS = ("_n", "_sy", "_syy", "_sy3", "_sy4")


def _moments(y: F.Column) -> list:
    return [y, y * y, y * y * y, y * y * y * y]


def reduce_to_cells(rows: DataFrame, keys: list, y: str) -> DataFrame:
    """Rows with equal ``keys`` collapsed to one cell: count and Σy, Σy², Σy³, Σy⁴.

    Rows with a null response are left out. One partial aggregate: each task sends
    at most one partial cell per key, so a key holding a third of all rows does not
    load one reducer.
    """
    yc = F.col(y).cast("double")
    powers = _moments(yc)
    return rows.where(yc.isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).cast("double").alias("_n"),
        *[F.sum(v).alias(name) for v, name in zip(powers, CELL_MOMENTS[1:])])


def as_cells(rows: DataFrame, y: str) -> DataFrame:
    """``rows`` as cells: unchanged if they are cells already, else each row a cell of one."""
    if "_n" in rows.columns:
        return rows
    yc = F.col(y).cast("double")
    return rows.where(yc.isNotNull()).withColumns(
        {"_n": F.lit(1.0), **dict(zip(CELL_MOMENTS[1:], _moments(yc)))})


def group_statistics(rows: DataFrame, strata: list[str], group: str, y: str, xs: list[str]) -> DataFrame:
    """Per stratum and group: n, Σx, Σy, Σxxᵀ (upper triangle), Σxy, Σy² (one partial aggregate)."""
    cells = as_cells(rows, y)
    cols = [F.lit(1.0)] + [F.col(x).cast("double") for x in xs]
    w = F.col("_n")
    aggs = [F.sum(w).alias("n"), F.sum("_sy").alias("sy"), F.sum("_syy").alias("syy")]
    aggs += [F.sum(w * c).alias(f"sx{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(c * F.col("_sy")).alias(f"sxy{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(w * cols[a] * cols[b]).alias(f"sxx{a}_{b}") for a, b in _pairs(len(cols))]
    return cells.groupBy(*strata, group).agg(*aggs)


def _complete(xs: list[str]) -> F.Column:
    cond = F.lit(True)
    for x in xs:
        cond = cond & F.col(x).isNotNull()
    return cond


# Steps of the second, finer pass across the grid neighbours of the best grid ratio.
REFINE_STEPS = 40


def refine_candidates(grid, best: float) -> tuple:
    """Ratios strictly between the grid neighbours of ``best``, other than ``best`` itself.

    Log-spaced, or evenly spaced when the lower neighbour is 0. Grid values were
    scored in the first pass already, so scoring them again could only swap a fit
    for a copy that differs by rounding.
    """
    k = grid.index(best)
    lo, hi = grid[max(k - 1, 0)], grid[min(k + 1, len(grid) - 1)]
    if lo == 0.0:
        values = [hi * i / REFINE_STEPS for i in range(1, REFINE_STEPS)]
    else:
        values = [lo * (hi / lo) ** (i / REFINE_STEPS) for i in range(1, REFINE_STEPS)]
    return tuple(v for v in values if not math.isclose(v, best, rel_tol=1e-9))


def _strata_schema(rows: DataFrame, strata: list[str], extra: list[str]) -> str:
    fields = [rows.schema[s] for s in strata]
    return ", ".join([f"`{fld.name}` {fld.dataType.simpleString()}" for fld in fields] + extra)


def _grid_sums(stats: DataFrame, strata: list[str], p: int, candidates: DataFrame | None = None) -> DataFrame:
    """For every stratum and ratio λ: Σ_j of the λ-weighted statistics and Σ_j log(1 + n_j λ).

    The ratios are ``RATIO_GRID`` for every stratum, or the (stratum, ``lam``) rows of
    ``candidates``, joined to the group table.
    """
    lam = F.col("lam")
    c = lam / (1 + F.col("n") * lam)
    if candidates is None:
        with_grid = stats.withColumn("lam", F.explode(F.array(*[F.lit(v) for v in RATIO_GRID])))
    else:
        with_grid = stats.join(candidates, strata)
    aggs = [
        F.sum("n").alias("N"), F.count(F.lit(1)).alias("groups"),
        F.sum(F.log1p(F.col("n") * lam)).alias("logdet"),
        F.sum(F.col("syy") - c * F.col("sy") * F.col("sy")).alias("yy"),
    ]
    aggs += [F.sum(F.col(f"sxy{i}") - c * F.col(f"sx{i}") * F.col("sy")).alias(f"xy{i}") for i in range(p)]
    aggs += [F.sum(F.col(f"sxx{a}_{b}") - c * F.col(f"sx{a}") * F.col(f"sx{b}")).alias(f"xx{a}_{b}")
             for a, b in _pairs(p)]
    return with_grid.groupBy(*strata, "lam").agg(*aggs)


def fit_random_intercept(rows: DataFrame, strata: list[str], group: str, y: str, xs: list[str],
                         method: str = "ml", refine: bool = True):
    """Fit the model per stratum; return a list of result dicts (one per stratum and term).

    ``method`` is ``"ml"`` (maximum likelihood) or ``"reml"`` (restricted maximum
    likelihood, which accounts for the p estimated coefficients: σ² = RSS / (n − p)
    and the profile gains −½ log|XᵀH⁻¹X|, with H = I + λZZᵀ). Each term also gets a
    Wald ``t_value`` and a two-sided normal ``p_value``.

    λ is chosen on ``RATIO_GRID`` and then, with ``refine``, among the ratios of
    :func:`refine_candidates` (a second aggregate over the group table, whose size
    does not depend on the row count).
    """
    if method not in ("ml", "reml"):
        raise ValueError(f"method must be 'ml' or 'reml', not {method!r}")
    reml = method == "reml"
    p = len(xs) + 1
    stats = group_statistics(as_cells(rows, y).where(_complete(xs)), strata, group, y, xs)
    best, independent = {}, {}
    _score_ratios(_grid_sums(stats, strata, p).collect(), strata, p, reml, best, independent)
    if refine and best:
        candidates = rows.sparkSession.createDataFrame(
            [(*key, float(v)) for key, fit in best.items() for v in refine_candidates(RATIO_GRID, fit["ratio"])],
            _strata_schema(rows, strata, ["lam double"]))
        _score_ratios(_grid_sums(stats, strata, p, candidates).collect(), strata, p, reml, best, {})
    out = []
    terms = ["intercept"] + list(xs)
    for key, fit in best.items():
        for i, term in enumerate(terms):
            t_value = float(fit["beta"][i] / fit["se"][i])
            out.append({**dict(zip(strata, key)), "term": term, "estimate": float(fit["beta"][i]),
                        "std_error": float(fit["se"][i]), "t_value": t_value,
                        "p_value": math.erfc(abs(t_value) / math.sqrt(2)), "method": method.upper(),
                        "n_obs": fit["n"], "n_groups": fit["groups"],
                        "sigma2": float(fit["sigma2"]), "tau2": float(fit["tau2"]), "ratio": fit["ratio"],
                        "log_likelihood": float(fit["loglik"]),
                        "log_likelihood_no_group": float(independent.get(key, float("nan")))})
    return out


def _score_ratios(grid, strata: list[str], p: int, reml: bool, best: dict, independent: dict) -> None:
    """Profile (restricted) likelihood of each (stratum, λ) row; keep the best fit per stratum in ``best``."""
    for r in grid:
        key = tuple(r[s] for s in strata)
        xx = np.zeros((p, p))
        for a, b in _pairs(p):
            xx[a, b] = xx[b, a] = r[f"xx{a}_{b}"]
        xy = np.array([r[f"xy{i}"] for i in range(p)])
        n = r["N"]
        if n <= p or np.linalg.matrix_rank(xx) < p:
            continue
        beta = np.linalg.solve(xx, xy)
        rss = r["yy"] - 2 * beta @ xy + beta @ xx @ beta
        if rss <= 0:
            continue
        dof = n - p if reml else n
        sigma2 = rss / dof
        loglik = -0.5 * (dof * (math.log(2 * math.pi * sigma2) + 1) + r["logdet"])
        if reml:
            loglik -= 0.5 * np.linalg.slogdet(xx)[1]
        if r["lam"] == 0.0:
            independent[key] = loglik
        if key not in best or loglik > best[key]["loglik"]:
            cov = np.linalg.inv(xx) * sigma2
            best[key] = {"loglik": loglik, "beta": beta, "se": np.sqrt(np.diag(cov)), "sigma2": sigma2,
                         "tau2": r["lam"] * sigma2, "ratio": r["lam"], "n": int(n), "groups": int(r["groups"])}


def variance_inflation(rows: DataFrame, strata: list[str], xs: list[str]) -> list[dict]:
    """Variance inflation factor of each feature within each stratum (complete rows only; cells weigh ``_n``).

    The covariance matrix comes from one partial aggregate of sums and cross
    products; its correlation matrix is inverted per stratum (p × p).
    """
    cols = [F.col(x).cast("double") for x in xs]
    w = F.col("_n") if "_n" in rows.columns else F.lit(1.0)
    p = len(xs)
    aggs = [F.sum(w).cast("double").alias("n")]
    aggs += [F.sum(w * c).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(w * cols[a] * cols[b]).alias(f"ss{a}_{b}") for a, b in _pairs(p)]
    out = []
    for r in rows.where(_complete(xs)).groupBy(*strata).agg(*aggs).collect():
        n = r["n"]
        if n < 2:
            continue
        mean = np.array([r[f"s{i}"] / n for i in range(p)])
        cov = np.zeros((p, p))
        for a, b in _pairs(p):
            cov[a, b] = cov[b, a] = (r[f"ss{a}_{b}"] - n * mean[a] * mean[b]) / (n - 1)
        sd = np.sqrt(np.diag(cov))
        if np.any(sd == 0):
            continue
        corr = cov / np.outer(sd, sd)
        if np.linalg.matrix_rank(corr) < p:
            continue
        vif = np.diag(np.linalg.inv(corr))
        eig = np.linalg.eigvalsh(corr)
        row = dict(zip(strata, (r[s] for s in strata)))
        for x, v in zip(xs, vif):
            out.append({**row, "diagnostic": f"vif_{x}", "value": float(v)})
        out.append({**row, "diagnostic": "condition_number", "value": float(math.sqrt(eig.max() / eig.min()))})
    return out


def _by_value(rows: DataFrame, strata: list[str], x: str, y: str) -> DataFrame:
    """Rows or cells reduced to (stratum, x) with n, Σy and Σy² (complete pairs only)."""
    xs = F.col(x).cast("double")
    return as_cells(rows, y).where(xs.isNotNull()).groupBy(*strata, xs.alias("_x")).agg(
        F.sum("_n").alias("_n"), F.sum("_sy").alias("_sy"), F.sum("_syy").alias("_syy"))


# Distance between candidate thresholds of a standardized stress measure.
THRESHOLD_STEP = 0.1


def hinge_threshold(rows: DataFrame, strata: list[str], x: str, y: str, step: float = THRESHOLD_STEP) -> list[dict]:
    """Per stratum, the threshold t where y's slope on x changes: y = a + b x + c max(x - t, 0).

    Rows are first reduced to (stratum, x) with n, Σy, Σy² (x takes few values);
    the grid of t is then expanded over that small table and the least-squares
    sums for every t come from one aggregate. The driver solves a 3 × 3 system per
    stratum and threshold and keeps the one with the least residual sum of squares.
    Candidates cover the observed range of x. ``threshold`` is None unless the slope rises
    there and the bend is worth its two parameters by the Bayesian information criterion.
    """
    reduced = _by_value(rows, strata, x, y)
    low, high = reduced.agg(F.min("_x"), F.max("_x")).first()
    if low is None:
        return []
    grid = [k * step for k in range(math.ceil(low / step), math.floor(high / step) + 1)] or [low]
    t = F.col("_t")
    feats = [F.lit(1.0), F.col("_x"), F.greatest(F.col("_x") - t, F.lit(0.0))]
    with_grid = reduced.withColumn("_t", F.explode(F.array(*[F.lit(float(v)) for v in grid])))
    aggs = [F.sum("_n").alias("n"), F.sum("_syy").alias("yy")]
    aggs += [F.sum(F.col("_n") * feats[a] * feats[b]).alias(f"xx{a}_{b}") for a, b in _pairs(3)]
    aggs += [F.sum(feats[a] * F.col("_sy")).alias(f"xy{a}") for a in range(3)]
    sums = with_grid.groupBy(*strata, "_t").agg(*aggs).collect()
    best = {}
    for r in sums:
        key = tuple(r[s] for s in strata)
        xx = np.zeros((3, 3))
        for a, b in _pairs(3):
            xx[a, b] = xx[b, a] = r[f"xx{a}_{b}"]
        xy = np.array([r[f"xy{a}"] for a in range(3)])
        if r["n"] < 4 or np.linalg.matrix_rank(xx) < 3:
            continue
        coef = np.linalg.solve(xx, xy)
        rss = r["yy"] - 2 * coef @ xy + coef @ xx @ coef
        # The straight line (no hinge) from the first two features, for comparison.
        line = np.linalg.solve(xx[:2, :2], xy[:2])
        rss_line = r["yy"] - 2 * line @ xy[:2] + line @ xx[:2, :2] @ line
        if key not in best or rss < best[key]["rss"]:
            n = r["n"]
            bends = coef[2] > 0 and n * math.log(max(rss_line, 1e-300) / max(rss, 1e-300)) > 2 * math.log(n)
            best[key] = {**dict(zip(strata, key)), "threshold": round(float(r["_t"]), 9) if bends else None, "intercept": float(coef[0]),
                         "slope_below": float(coef[1]), "slope_above": float(coef[1] + coef[2]),
                         "rss": float(rss), "rss_linear": float(rss_line), "n": int(r["n"])}
    return list(best.values())


def _zone_map(values: dict) -> F.Column:
    """Literal map from stratum value to a number (strata are few: zones)."""
    pairs = []
    for k, v in values.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.create_map(*pairs)


def fit_negbin_mixed(rows: DataFrame, stratum: str, group: str, y: str, xs: list[str], spark_checkpoint,
                     max_iter: int = 30, tol: float = 1e-7) -> list[dict]:
    """Negative-binomial counts with a log link and a random intercept per group, per stratum.

    Fitted by penalized quasi-likelihood: each iteration forms the IRLS working
    response and weights (variance μ + μ²/θ), fits the weighted random-intercept
    model from per-group sums with the variance of the group effect chosen on a
    grid and refined between the grid neighbours of the best value, predicts the
    group effects, and re-estimates θ by moments. Covariates are
    constant within a cell (stratum, group, covariate values), so the rows are
    reduced once to cells holding n, Σy and Σy²; the iterations run on that table,
    checkpointed with ``spark_checkpoint`` to cut its lineage each round.
    """
    p = len(xs) + 1
    complete = F.col(y).isNotNull() & F.col(stratum).isNotNull()
    for x in xs:
        complete = complete & F.col(x).isNotNull()
    yc = F.col(y).cast("double")
    cells = rows.where(complete).groupBy(stratum, group, *[F.col(x).cast("double").alias(f"x{i + 1}")
                                                           for i, x in enumerate(xs)]).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(yc).alias("sy"), F.sum(yc * yc).alias("syy"))
    cells = cells.withColumns({"x0": F.lit(1.0), "eta": F.log(F.col("sy") / F.col("n") + 0.5)})
    cells = spark_checkpoint(cells)
    xcols = [F.col(f"x{i}") for i in range(p)]
    theta = {r[stratum]: 1.0 for r in cells.select(stratum).distinct().collect()}
    beta = {k: np.zeros(p) for k in theta}
    fits, unfitted = {}, []
    for iteration in range(1, max_iter + 1):
        if not theta:
            break
        mu = F.exp("eta")
        w = mu / (1 + mu / _zone_map(theta)[F.col(stratum)])
        resid = (F.col("sy") - F.col("n") * mu) / mu
        sum_z = F.col("n") * F.col("eta") + resid
        sum_zz = (F.col("n") * F.col("eta") ** 2 + 2 * F.col("eta") * resid
                  + (F.col("syy") - 2 * mu * F.col("sy") + F.col("n") * mu * mu) / (mu * mu))
        aggs = [F.sum(F.col("n") * w).alias("W"), F.sum(w * sum_z).alias("swz"), F.sum(w * sum_zz).alias("swzz")]
        aggs += [F.sum(F.col("n") * w * xcols[a]).alias(f"swx{a}") for a in range(p)]
        aggs += [F.sum(w * xcols[a] * sum_z).alias(f"swxz{a}") for a in range(p)]
        aggs += [F.sum(F.col("n") * w * xcols[a] * xcols[b]).alias(f"swxx{a}_{b}") for a, b in _pairs(p)]
        groups = cells.groupBy(stratum, group).agg(*aggs)
        tau = F.col("tau2")
        c = tau / (1 + tau * F.col("W"))
        gaggs = [F.sum(F.log1p(tau * F.col("W"))).alias("logdet"),
                 F.sum(F.col("swzz") - c * F.col("swz") ** 2).alias("zz"), F.count(F.lit(1)).alias("groups")]
        gaggs += [F.sum(F.col(f"swxz{a}") - c * F.col(f"swx{a}") * F.col("swz")).alias(f"b{a}") for a in range(p)]
        gaggs += [F.sum(F.col(f"swxx{a}_{b}") - c * F.col(f"swx{a}") * F.col(f"swx{b}")).alias(f"A{a}_{b}")
                  for a, b in _pairs(p)]
        best = {}

        def score(grid):
            for r in grid:
                a_mat = np.zeros((p, p))
                for a, b in _pairs(p):
                    a_mat[a, b] = a_mat[b, a] = r[f"A{a}_{b}"]
                bvec = np.array([r[f"b{a}"] for a in range(p)])
                if np.linalg.matrix_rank(a_mat) < p:
                    continue
                est = np.linalg.solve(a_mat, bvec)
                ll = -0.5 * (r["logdet"] + r["zz"] - 2 * est @ bvec + est @ a_mat @ est)
                k = r[stratum]
                if k not in best or ll > best[k]["ll"]:
                    best[k] = {"ll": ll, "beta": est, "tau2": r["tau2"], "cov": np.linalg.inv(a_mat),
                               "groups": r["groups"]}

        score(groups.withColumn("tau2", F.explode(F.array(*[F.lit(v) for v in RATIO_GRID]))).groupBy(
            stratum, "tau2").agg(*gaggs).collect())
        # Second pass: τ² between the grid neighbours of each stratum's best grid value.
        candidates = rows.sparkSession.createDataFrame(
            [(k, float(v)) for k, b in best.items() for v in refine_candidates(RATIO_GRID, b["tau2"])],
            _strata_schema(cells, [stratum], ["tau2 double"]))
        score(groups.join(candidates, stratum).groupBy(stratum, "tau2").agg(*gaggs).collect())
        # Strata whose features do not vary enough cannot be fitted; the others go on without them.
        for k in [k for k in theta if k not in best]:
            unfitted.append(k)
            del theta[k]
        if not best:
            break
        cells, groups = (t.where(F.col(stratum).isin(list(best))) for t in (cells, groups))
        change = max(float(np.max(np.abs(best[k]["beta"] - beta[k]))) for k in best)
        beta = {k: best[k]["beta"] for k in best}
        tau2 = {k: best[k]["tau2"] for k in best}
        beta_cols = [_zone_map({k: v[a] for k, v in beta.items()})[F.col(stratum)] for a in range(p)]
        tau_col = _zone_map(tau2)[F.col(stratum)]
        linear = sum(beta_cols[a] * F.col(f"swx{a}") for a in range(p))
        effects = groups.select(stratum, group, (tau_col / (1 + tau_col * F.col("W")) * (F.col("swz") - linear))
                                .alias("u"))
        fixed = sum(beta_cols[a] * xcols[a] for a in range(p))
        cells = spark_checkpoint(
            cells.drop("eta").join(effects, [stratum, group], "left")
            .withColumn("eta", fixed + F.coalesce(F.col("u"), F.lit(0.0))).drop("u"))
        mu = F.exp("eta")
        moments = cells.groupBy(stratum).agg(
            F.sum(F.col("n") * mu * mu).alias("m2"),
            F.sum(F.col("syy") - 2 * mu * F.col("sy") + F.col("n") * mu * mu - F.col("n") * mu).alias("excess"),
            F.sum("n").alias("n")).collect()
        for r in moments:
            theta[r[stratum]] = r["m2"] / r["excess"] if r["excess"] > 0 else 1e8
        fits = {k: {**best[k], "theta": theta[k], "iterations": iteration,
                    "converged": change < tol,
                    "n": next(int(m["n"]) for m in moments if m[stratum] == k)} for k in best}
        if change < tol:
            break
    # Pearson dispersion of the final fit (conditional on the predicted group effects):
    # Σ (y − μ)² / V(μ) over n − p, with the negative-binomial variance and with the
    # Poisson variance μ; per cell Σ (y − μ)² = Σy² − 2μ Σy + n μ².
    mu = F.exp("eta")
    square = F.col("syy") - 2 * mu * F.col("sy") + F.col("n") * mu * mu
    chi2 = {} if not fits else {r[stratum]: r for r in cells.groupBy(stratum).agg(
        F.sum(square / (mu + mu * mu / _zone_map(theta)[F.col(stratum)])).alias("nb"),
        F.sum(square / mu).alias("poisson")).collect()}
    out = []
    terms = ["intercept"] + list(xs)
    for k, f in fits.items():
        se = np.sqrt(np.diag(f["cov"]))
        dof = f["n"] - p
        nb_disp = chi2[k]["nb"] / dof if dof > 0 else None
        pois_disp = chi2[k]["poisson"] / dof if dof > 0 else None
        for i, term in enumerate(terms):
            out.append({stratum: k, "term": term, "estimate": float(f["beta"][i]), "std_error": float(se[i]),
                        "theta": float(f["theta"]), "tau2": float(f["tau2"]), "n_obs": f["n"],
                        "n_groups": int(f["groups"]), "iterations": f["iterations"],
                        "pearson_dispersion": nb_disp, "poisson_dispersion": pois_disp, "converged": f["converged"]})
    return out + [{stratum: k, "term": term, "converged": False} for k in unfitted for term in terms]


def fold_of(key: str, folds: int) -> F.Column:
    """Cross-validation fold of a row: a hash of ``key`` modulo ``folds``.

    The same key always lands in the same fold, whatever the partitioning or the
    order of the rows, so the folds are reproducible across runs and clusters.
    """
    return F.pmod(F.xxhash64(F.col(key)), F.lit(folds)).cast("int")


def _params_frame(rows: DataFrame, strata: list[str], fits: list[dict], p: int) -> DataFrame:
    """One row per stratum with the fitted coefficients b0..b{p-1}, λ = τ²/σ² and σ."""
    by_stratum = {}
    for f in fits:
        key = tuple(f[s] for s in strata)
        by_stratum.setdefault(key, {"sigma2": f["sigma2"], "ratio": f["ratio"], "beta": []})["beta"].append(
            f["estimate"])
    schema = _strata_schema(rows, strata, [f"b{a} double" for a in range(p)] + ["lam double", "sigma double"])
    data = [(*key, *v["beta"], v["ratio"], math.sqrt(v["sigma2"])) for key, v in by_stratum.items()]
    return rows.sparkSession.createDataFrame(data, schema)


def conditional_residuals(rows: DataFrame, strata: list[str], group: str, y: str, xs: list[str],
                          fits: list[dict]) -> list[dict]:
    """Per stratum: moments of the residuals y − xᵀβ − û_group of a fitted model and a normality test.

    ``fits`` is the output of :func:`fit_random_intercept` on the same rows or cells.
    The predicted group effect û_j = c_j (Σy − Σxᵀβ) comes from the per-group sums (a
    table of groups, joined back by size-adaptive join). Within a cell the fitted
    value m is constant, so Σ(y − m)ᵏ for k ≤ 4 expands into the cell's power sums
    and no row is revisited. Reported: mean, standard deviation, skewness, excess
    kurtosis, and the Jarque–Bera statistic n (S² + K²/4) / 6 with its χ²(2) tail
    probability (small when the residuals are far from normal).
    """
    p = len(xs) + 1
    cells = as_cells(rows, y).where(_complete([*xs, *strata]))
    params = _params_frame(rows, strata, fits, p)
    bcols = [F.col(f"b{a}") for a in range(p)]
    lam = F.col("lam")
    stats = group_statistics(cells, strata, group, y, xs).join(params, strata)
    effects = stats.select(
        *[F.col(s).alias(f"_e_{s}") for s in strata], F.col(group).alias("_e_g"),
        (lam / (1 + F.col("n") * lam) * (F.col("sy") - sum(bcols[a] * F.col(f"sx{a}") for a in range(p))))
        .alias("_u"))
    cond = F.col(group).eqNullSafe(F.col("_e_g"))
    for s in strata:
        cond = cond & (F.col(s) == F.col(f"_e_{s}"))
    xcols = [F.lit(1.0)] + [F.col(x).cast("double") for x in xs]
    m = F.col("_m")
    n, s1, s2, s3, s4 = (F.col(c) for c in CELL_MOMENTS)
    fitted = cells.join(effects, cond).join(params, strata).withColumn(
        "_m", sum(bcols[a] * xcols[a] for a in range(p)) + F.col("_u"))
    sums = fitted.groupBy(*strata).agg(
        F.sum(n).alias("n"),
        F.sum(s1 - n * m).alias("r1"),
        F.sum(s2 - 2 * m * s1 + n * m * m).alias("r2"),
        F.sum(s3 - 3 * m * s2 + 3 * m * m * s1 - n * m * m * m).alias("r3"),
        F.sum(s4 - 4 * m * s3 + 6 * m * m * s2 - 4 * m * m * m * s1 + n * m * m * m * m).alias("r4"),
    ).collect()
    out = []
    for row in sums:
        count = row["n"]
        mean = row["r1"] / count
        e2, e3, e4 = row["r2"] / count, row["r3"] / count, row["r4"] / count
        m2 = e2 - mean ** 2
        m3 = e3 - 3 * mean * e2 + 2 * mean ** 3
        m4 = e4 - 4 * mean * e3 + 6 * mean ** 2 * e2 - 3 * mean ** 4
        skew = m3 / m2 ** 1.5 if m2 > 0 else None
        kurt = m4 / m2 ** 2 - 3 if m2 > 0 else None
        jb = count / 6 * (skew ** 2 + kurt ** 2 / 4) if m2 > 0 else None
        out.append({
            **{s: row[s] for s in strata}, "residual_mean": mean, "residual_sd": math.sqrt(max(m2, 0.0)),
            "residual_skewness": skew, "residual_excess_kurtosis": kurt,
            "jarque_bera": jb, "jarque_bera_p": math.exp(-jb / 2) if jb is not None else None,
        })
    return out


def cross_validate_ratio(rows: DataFrame, strata: list[str], group: str, y: str, xs: list[str], fold_key: str,
                         folds: int = 5, grid=RATIO_GRID, fold_col: str | None = None) -> list[dict]:
    """K-fold cross-validated prediction error of the random-intercept model for each variance ratio λ.

    For fold f and ratio λ the model is fitted on the other folds (coefficients from
    the λ-weighted training sums, group effects predicted from each group's training
    rows) and scored on fold f, where a held-out row's prediction is xᵀβ + û_group.
    Everything reduces to per (stratum, group, fold) sums: training sums are group
    totals minus the fold's own, and a fold's squared error expands into its sums.
    Returns one dict per stratum and λ with ``n`` (scored rows) and ``rmse``.

    ``fold_col`` names a column that already holds each row's fold (cells reduced
    with :func:`fold_of` among their keys); otherwise folds come from ``fold_key``.
    """
    p = len(xs) + 1
    tagged = rows.withColumn("_fold", F.col(fold_col) if fold_col else fold_of(fold_key, folds))
    tagged = as_cells(tagged, y).where(_complete([*xs, *strata]))
    cells = group_statistics(tagged, strata + [group], "_fold", y, xs)
    stat_cols = ["n", "sy", "syy"] + [f"sx{a}" for a in range(p)] + [f"sxy{a}" for a in range(p)] + [
        f"sxx{a}_{b}" for a, b in _pairs(p)]
    in_group = Window.partitionBy(*strata, group)
    cells = cells.withColumns({f"t_{c}": F.sum(c).over(in_group) for c in stat_cols}).withColumn(
        "_first", F.col("_fold") == F.min("_fold").over(in_group))
    cells = cells.select("*", F.posexplode(F.array(*[F.lit(float(v)) for v in grid])).alias("_k", "lam"))
    lam = F.col("lam")

    def tr(c):
        return F.col(f"t_{c}") - F.col(c)

    c_full = lam / (1 + F.col("t_n") * lam)
    c_tr = lam / (1 + tr("n") * lam)
    aggs = []
    for a, b in _pairs(p):
        full = F.col(f"t_sxx{a}_{b}") - c_full * F.col(f"t_sx{a}") * F.col(f"t_sx{b}")
        train = tr(f"sxx{a}_{b}") - c_tr * tr(f"sx{a}") * tr(f"sx{b}")
        aggs += [F.sum(F.when(F.col("_first"), full).otherwise(0.0)).alias(f"fxx{a}_{b}"),
                 F.sum(full - train).alias(f"dxx{a}_{b}")]
    for a in range(p):
        full = F.col(f"t_sxy{a}") - c_full * F.col(f"t_sx{a}") * F.col("t_sy")
        train = tr(f"sxy{a}") - c_tr * tr(f"sx{a}") * tr("sy")
        aggs += [F.sum(F.when(F.col("_first"), full).otherwise(0.0)).alias(f"fxy{a}"),
                 F.sum(full - train).alias(f"dxy{a}")]
    sums = cells.groupBy(*strata, "_k", "_fold").agg(*aggs).collect()
    # Training sums of fold f: all groups' full-data sums minus what fold f's rows take away.
    full_sums = {}
    for r in sums:
        key = (tuple(r[s] for s in strata), r["_k"])
        acc = full_sums.setdefault(key, [np.zeros((p, p)), np.zeros(p)])
        for a, b in _pairs(p):
            acc[0][a, b] += r[f"fxx{a}_{b}"]
            if a != b:
                acc[0][b, a] += r[f"fxx{a}_{b}"]
        acc[1] += np.array([r[f"fxy{a}"] for a in range(p)])
    betas = []
    for r in sums:
        key = tuple(r[s] for s in strata)
        xx, xy = full_sums[(key, r["_k"])]
        xx, xy = xx.copy(), xy.copy()
        for a, b in _pairs(p):
            xx[a, b] -= r[f"dxx{a}_{b}"]
            if a != b:
                xx[b, a] -= r[f"dxx{a}_{b}"]
        xy -= np.array([r[f"dxy{a}"] for a in range(p)])
        if np.linalg.matrix_rank(xx) < p:
            continue
        betas.append((*key, r["_k"], r["_fold"], *[float(v) for v in np.linalg.solve(xx, xy)]))
    schema = _strata_schema(rows, strata, ["_k int", "_fold int"] + [f"b{a} double" for a in range(p)])
    beta_df = rows.sparkSession.createDataFrame(betas, schema)
    bcols = [F.col(f"b{a}") for a in range(p)]
    u = c_tr * (tr("sy") - sum(bcols[a] * tr(f"sx{a}") for a in range(p)))
    quad = sum((1 if a == b else 2) * bcols[a] * bcols[b] * F.col(f"sxx{a}_{b}") for a, b in _pairs(p))
    sse = (F.col("syy") - 2 * sum(bcols[a] * F.col(f"sxy{a}") for a in range(p)) - 2 * F.col("_u") * F.col("sy")
           + quad + 2 * F.col("_u") * sum(bcols[a] * F.col(f"sx{a}") for a in range(p))
           + F.col("n") * F.col("_u") * F.col("_u"))
    scored = cells.join(beta_df, [*strata, "_k", "_fold"]).withColumn("_u", u).groupBy(*strata, "_k", "lam").agg(
        F.sum("n").alias("n"), F.sum(sse).alias("sse")).collect()
    return [{**{s: r[s] for s in strata}, "lam": r["lam"], "n": int(r["n"]),
             "rmse": math.sqrt(max(r["sse"], 0.0) / r["n"])} for r in scored]


# Knots of the smooth of a standardized stress measure: -2.0 to 2.0 in steps of 0.25.
SPLINE_KNOTS = tuple(k / 4 for k in range(-8, 9))
# Smoothing parameters tried, as multiples of the row count: 1e-6 to 1e6, log-spaced.
SMOOTHING_GRID = tuple(10 ** (k / 4) for k in range(-24, 25))
# A smooth whose effective degrees of freedom exceed 2 by less than this is a straight line.
LINEAR_EDF = 0.01


def penalized_spline_threshold(rows: DataFrame, strata: list[str], x: str, y: str, knots=SPLINE_KNOTS,
                               smoothing=SMOOTHING_GRID) -> list[dict]:
    """Per stratum, an additive smooth f(x) and the x at which it bends upward most sharply.

    f is a penalized regression spline, f(x) = a + b x + Σ_k c_k max(x − κ_k, 0), with
    a ridge penalty λ Σ c_k² on the bends; λ is chosen by generalized cross-validation
    (GCV = n · RSS / (n − edf)²) over ``smoothing`` × n. Everything the fit needs is the
    sums of the basis cross products, which one aggregate computes after the rows
    are reduced to (stratum, x) with n, Σy and Σy². The threshold is the knot with
    the largest positive bend c_k; it is None when the curve never bends upward or
    the chosen smooth is a straight line (``edf`` within ``LINEAR_EDF`` of 2).
    """
    reduced = _by_value(rows, strata, x, y)
    basis = [F.lit(1.0), F.col("_x")] + [F.greatest(F.col("_x") - F.lit(float(k)), F.lit(0.0)) for k in knots]
    p = len(basis)
    aggs = [F.sum("_n").alias("n"), F.sum("_syy").alias("yy")]
    aggs += [F.sum(F.col("_n") * basis[a] * basis[b]).alias(f"xx{a}_{b}") for a, b in _pairs(p)]
    aggs += [F.sum(basis[a] * F.col("_sy")).alias(f"xy{a}") for a in range(p)]
    out = []
    penalty = np.diag([0.0, 0.0] + [1.0] * len(knots))
    for r in reduced.groupBy(*strata).agg(*aggs).collect():
        n = r["n"]
        xx = np.zeros((p, p))
        for a, b in _pairs(p):
            xx[a, b] = xx[b, a] = r[f"xx{a}_{b}"]
        xy = np.array([r[f"xy{a}"] for a in range(p)])
        if n < 4 or np.linalg.matrix_rank(xx[:2, :2]) < 2:
            continue
        best = None
        for s in smoothing:
            lam = s * n
            system = xx + lam * penalty
            coef = np.linalg.solve(system, xy)
            rss = max(r["yy"] - 2 * coef @ xy + coef @ xx @ coef, 0.0)
            edf = float(np.trace(np.linalg.solve(system, xx)))
            if n - edf <= 0:
                continue
            gcv = n * rss / (n - edf) ** 2
            if best is None or gcv < best["gcv"]:
                best = {"gcv": gcv, "coef": coef, "rss": rss, "edf": edf, "lam": lam}
        if best is None:
            continue
        coef = best["coef"]
        bends = coef[2:]
        k = int(np.argmax(bends))
        rising = bends[k] > 0 and best["edf"] - 2 > LINEAR_EDF
        below = coef[1] + float(bends[:k].sum())
        line = np.linalg.solve(xx[:2, :2], xy[:2])
        rss_line = r["yy"] - 2 * line @ xy[:2] + line @ xx[:2, :2] @ line
        out.append({**{st: r[st] for st in strata}, "threshold": float(knots[k]) if rising else None,
                    "slope_below": float(below) if rising else None,
                    "slope_above": float(below + bends[k]) if rising else None,
                    "edf": best["edf"], "smoothing": float(best["lam"]), "gcv": float(best["gcv"]),
                    "rss": float(best["rss"]), "rss_linear": float(rss_line), "n": int(n)})
    return out
