"""Random-intercept model from sufficient statistics against a brute-force fit."""

from __future__ import annotations

import math

import numpy as np
import pytest

from droughtlens.operators.models import RATIO_GRID, fit_random_intercept, refine_candidates


def _brute_force(groups, reml=False):
    """(Restricted) maximum likelihood over RATIO_GRID, then over the refined ratios, with dense matrices."""
    coarse = _best_over(groups, reml, RATIO_GRID)
    fine = _best_over(groups, reml, refine_candidates(RATIO_GRID, coarse[5]))
    return max(coarse, fine, key=lambda b: b[0])[:5]


def _best_over(groups, reml, ratios):
    """The best ratio of ``ratios`` with the full covariance matrix of each group."""
    best = None
    for lam in ratios:
        xtvx = 0
        xtvy = 0
        for x, y in groups:
            v_inv = np.eye(len(y)) - lam / (1 + len(y) * lam) * np.ones((len(y), len(y)))
            xtvx = xtvx + x.T @ v_inv @ x
            xtvy = xtvy + x.T @ v_inv @ y
        beta = np.linalg.solve(xtvx, xtvy)
        n = sum(len(y) for _, y in groups)
        rss = 0.0
        logdet = 0.0
        for x, y in groups:
            v_inv = np.eye(len(y)) - lam / (1 + len(y) * lam) * np.ones((len(y), len(y)))
            r = y - x @ beta
            rss += r @ v_inv @ r
            logdet += math.log1p(len(y) * lam)
        dof = n - xtvx.shape[0] if reml else n
        sigma2 = rss / dof
        loglik = -0.5 * (dof * (math.log(2 * math.pi * sigma2) + 1) + logdet)
        if reml:
            loglik -= 0.5 * math.log(np.linalg.det(xtvx))
        if best is None or loglik > best[0]:
            best = (loglik, beta, sigma2, lam * sigma2, np.sqrt(np.diag(np.linalg.inv(xtvx)) * sigma2), lam)
    return best


def test_matches_brute_force(spark):
    # Made-up grouped data: 6 groups of unequal size with a group effect, one odd group of 1 row.
    rng = np.random.default_rng(3)
    rows, groups = [], []
    for g, size in enumerate([5, 9, 3, 12, 7, 1]):
        effect = rng.normal(0, 0.8)
        x1 = rng.normal(0, 1, size)
        y = 1.5 + 0.7 * x1 + effect + rng.normal(0, 0.5, size)
        rows += [("A", f"g{g}", float(a), float(b)) for a, b in zip(x1, y)]
        groups.append((np.column_stack([np.ones(size), x1]), y))
    rows.append(("A", "g0", None, 2.0))  # an incomplete row is left out
    df = spark.createDataFrame(rows, "zone string, grp string, x double, y double")
    fits = {f["term"]: f for f in fit_random_intercept(df, ["zone"], "grp", "y", ["x"])}
    loglik, beta, sigma2, tau2, _ = _brute_force(groups)
    assert fits["intercept"]["estimate"] == pytest.approx(beta[0], rel=1e-8)
    assert fits["x"]["estimate"] == pytest.approx(beta[1], rel=1e-8)
    assert fits["x"]["sigma2"] == pytest.approx(sigma2, rel=1e-8)
    assert fits["x"]["tau2"] == pytest.approx(tau2, rel=1e-8)
    assert fits["x"]["log_likelihood"] == pytest.approx(loglik, rel=1e-9)
    assert fits["x"]["n_obs"] == 37 and fits["x"]["n_groups"] == 6
    assert tau2 > 0


def test_reml_matches_brute_force(spark):
    # Made-up grouped data with a clear group effect and uneven group sizes.
    rng = np.random.default_rng(8)
    rows, groups = [], []
    for g, size in enumerate([4, 10, 6, 2, 13]):
        effect = rng.normal(0, 1.0)
        x1 = rng.normal(0, 1, size)
        y = 0.5 - 0.3 * x1 + effect + rng.normal(0, 0.4, size)
        rows += [("B", f"g{g}", float(a), float(b)) for a, b in zip(x1, y)]
        groups.append((np.column_stack([np.ones(size), x1]), y))
    df = spark.createDataFrame(rows, "zone string, grp string, x double, y double")
    fits = {f["term"]: f for f in fit_random_intercept(df, ["zone"], "grp", "y", ["x"], method="reml")}
    loglik, beta, sigma2, tau2, se = _brute_force(groups, reml=True)
    ml = {f["term"]: f for f in fit_random_intercept(df, ["zone"], "grp", "y", ["x"])}
    assert fits["x"]["method"] == "REML" and ml["x"]["method"] == "ML"
    assert fits["x"]["estimate"] == pytest.approx(beta[1], rel=1e-8)
    assert fits["x"]["std_error"] == pytest.approx(se[1], rel=1e-8)
    assert fits["x"]["sigma2"] == pytest.approx(sigma2, rel=1e-8)
    assert fits["x"]["tau2"] == pytest.approx(tau2, rel=1e-8)
    assert fits["x"]["log_likelihood"] == pytest.approx(loglik, rel=1e-9)
    assert fits["x"]["t_value"] == pytest.approx(beta[1] / se[1], rel=1e-8)
    assert fits["x"]["p_value"] == pytest.approx(math.erfc(abs(beta[1] / se[1]) / math.sqrt(2)), rel=1e-8)
    # Both fits find the planted group effect.
    assert fits["x"]["tau2"] > 0 and ml["x"]["tau2"] > 0


def test_variance_inflation_matches_numpy(spark):
    from droughtlens.operators.models import variance_inflation

    # Made-up correlated features; one row with a missing value is left out.
    rng = np.random.default_rng(5)
    a = rng.normal(size=40)
    b = 0.8 * a + rng.normal(scale=0.5, size=40)
    c = rng.normal(size=40)
    rows = [("Z", float(x), float(y), float(z)) for x, y, z in zip(a, b, c)] + [("Z", None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "zone string, a double, b double, c double")
    got = {d["diagnostic"]: d["value"] for d in variance_inflation(df, ["zone"], ["a", "b", "c"])}
    corr = np.corrcoef(np.vstack([a, b, c]))
    expected = np.diag(np.linalg.inv(corr))
    for name, v in zip(["a", "b", "c"], expected):
        assert got[f"vif_{name}"] == pytest.approx(v, rel=1e-9)
    eig = np.linalg.eigvalsh(corr)
    assert got["condition_number"] == pytest.approx(np.sqrt(eig.max() / eig.min()), rel=1e-9)


def test_hinge_threshold_matches_least_squares(spark):
    from droughtlens.operators.models import hinge_threshold

    # Made-up response that bends upward at x = 0.5, with repeated x values and noise.
    rng = np.random.default_rng(11)
    x = np.round(rng.uniform(-2, 2, 300), 1)
    y = 1.0 + 0.2 * x + 1.5 * np.maximum(x - 0.5, 0) + rng.normal(0, 0.1, 300)
    rows = [("Z", float(a), float(b)) for a, b in zip(x, y)] + [("Z", None, 3.0)]
    df = spark.createDataFrame(rows, "zone string, x double, y double")
    got = hinge_threshold(df, ["zone"], "x", "y")[0]
    best = None
    for t in [k / 10 for k in range(-30, 31)]:
        design = np.column_stack([np.ones_like(x), x, np.maximum(x - t, 0)])
        if np.linalg.matrix_rank(design) < 3:
            continue
        coef, *_ = np.linalg.lstsq(design, y, rcond=None)
        rss = float(((y - design @ coef) ** 2).sum())
        if best is None or rss < best[0]:
            best = (rss, t, coef)
    assert got["threshold"] == best[1] == 0.5
    assert got["rss"] == pytest.approx(best[0], rel=1e-6)
    assert got["slope_below"] == pytest.approx(best[2][1], rel=1e-6)
    assert got["slope_above"] == pytest.approx(best[2][1] + best[2][2], rel=1e-6)
    assert got["n"] == 300


def _negbin_brute_force(x, y, g, max_iter=30, tol=1e-7):
    """The same penalized quasi-likelihood fit on raw rows with dense matrices per group."""
    p = x.shape[1]
    keys = {}
    for i in range(len(y)):
        keys.setdefault((g[i], tuple(x[i])), []).append(i)
    eta = np.zeros(len(y))
    for idx in keys.values():
        eta[idx] = math.log(y[idx].mean() + 0.5)
    theta, beta = 1.0, np.zeros(p)
    groups = sorted(set(g))
    for it in range(1, max_iter + 1):
        mu = np.exp(eta)
        w = mu / (1 + mu / theta)
        z = eta + (y - mu) / mu
        def fit(tau2):
            a_mat, bvec, quad, logdet = np.zeros((p, p)), np.zeros(p), 0.0, 0.0
            for j in groups:
                m = g == j
                wj = w[m]
                v_inv = np.diag(wj) - tau2 / (1 + tau2 * wj.sum()) * np.outer(wj, wj)
                a_mat += x[m].T @ v_inv @ x[m]
                bvec += x[m].T @ v_inv @ z[m]
                quad += z[m] @ v_inv @ z[m]
                logdet += math.log1p(tau2 * wj.sum())
            est = np.linalg.solve(a_mat, bvec)
            return (-0.5 * (logdet + quad - 2 * est @ bvec + est @ a_mat @ est), est, tau2)

        best = max((fit(t) for t in RATIO_GRID), key=lambda b: b[0])
        best = max([best] + [fit(t) for t in refine_candidates(RATIO_GRID, best[2])], key=lambda b: b[0])
        change = np.max(np.abs(best[1] - beta))
        beta, tau2 = best[1], best[2]
        eta = x @ beta
        for j in groups:
            m = g == j
            c = tau2 / (1 + tau2 * w[m].sum())
            eta[m] += c * (w[m] @ z[m] - w[m] @ (x[m] @ beta))
        mu = np.exp(eta)
        excess = ((y - mu) ** 2 - mu).sum()
        theta = (mu * mu).sum() / excess if excess > 0 else 1e8
        if change < tol:
            break
    mu = np.exp(eta)
    dof = len(y) - p
    dispersion = (((y - mu) ** 2) / (mu + mu * mu / theta)).sum() / dof
    return beta, theta, tau2, it, dispersion, (((y - mu) ** 2) / mu).sum() / dof


def test_negbin_mixed_matches_brute_force(spark, tmp_dir):
    from droughtlens.operators.models import fit_negbin_mixed

    # Made-up counts: 8 groups with random effects, covariates constant within small cells.
    rng = np.random.default_rng(7)
    xs, ys, gs = [], [], []
    for j in range(8):
        u = rng.normal(0, 0.4)
        for _ in range(4):
            x1 = round(float(rng.normal()), 3)
            mu = math.exp(2.0 + 0.3 * x1 + u)
            for _ in range(int(rng.integers(1, 6))):
                xs.append(x1)
                ys.append(float(rng.negative_binomial(2.0, 2.0 / (2.0 + mu))))
                gs.append(f"g{j}")
    rows = [("Z", gj, xv, yv) for gj, xv, yv in zip(gs, xs, ys)]
    df = spark.createDataFrame(rows, "zone string, grp string, x double, y double")
    spark.sparkContext.setCheckpointDir(f"{tmp_dir}/ck")
    fits = {f["term"]: f for f in fit_negbin_mixed(df, "zone", "grp", "y", ["x"], lambda d: d.checkpoint())}
    x = np.column_stack([np.ones(len(xs)), np.array(xs)])
    beta, theta, tau2, iterations, nb_disp, pois_disp = _negbin_brute_force(x, np.array(ys), np.array(gs))
    assert fits["intercept"]["estimate"] == pytest.approx(beta[0], rel=1e-6)
    assert fits["x"]["estimate"] == pytest.approx(beta[1], rel=1e-6)
    assert fits["x"]["theta"] == pytest.approx(theta, rel=1e-6)
    assert fits["x"]["tau2"] == pytest.approx(tau2, rel=1e-9)
    assert fits["x"]["iterations"] == iterations
    assert fits["x"]["pearson_dispersion"] == pytest.approx(nb_disp, rel=1e-6)
    assert fits["x"]["poisson_dispersion"] == pytest.approx(pois_disp, rel=1e-6)
    assert fits["x"]["poisson_dispersion"] > fits["x"]["pearson_dispersion"]


def _grouped_rows(seed=13):
    """Made-up grouped data: uneven groups with effects, one single-row group and a null-group row."""
    rng = np.random.default_rng(seed)
    rows = []
    rid = 0
    for g, size in enumerate([6, 11, 4, 15, 8, 1, 9]):
        effect = rng.normal(0, 0.7)
        for _ in range(size):
            x1 = float(rng.normal())
            rows.append(("A", f"g{g}", rid, x1, float(1.0 + 0.4 * x1 + effect + rng.normal(0, 0.5))))
            rid += 1
    rows.append(("A", None, rid, 0.3, 1.2))
    rows.append(("A", "g1", rid + 1, None, 2.0))  # incomplete: left out
    return rows


def test_conditional_residuals_match_direct_computation(spark):
    from droughtlens.operators.models import conditional_residuals

    rows = _grouped_rows()
    df = spark.createDataFrame(rows, "zone string, grp string, rid long, x double, y double")
    fits = fit_random_intercept(df, ["zone"], "grp", "y", ["x"])
    got = conditional_residuals(df, ["zone"], "grp", "y", ["x"], fits)[0]
    b = [f["estimate"] for f in fits]
    lam = fits[0]["tau2"] / fits[0]["sigma2"]
    sigma = math.sqrt(fits[0]["sigma2"])
    live = [r for r in rows if r[3] is not None]
    resid = []
    for g in {r[1] for r in live}:
        part = [r for r in live if r[1] == g]
        raw = np.array([r[4] - b[0] - b[1] * r[3] for r in part])
        u = lam / (1 + len(part) * lam) * raw.sum()
        resid += list(raw - u)
    resid = np.array(resid)
    centred = resid - resid.mean()
    m2 = (centred ** 2).mean()
    assert got["residual_mean"] == pytest.approx(resid.mean(), abs=1e-10)
    assert got["residual_sd"] == pytest.approx(math.sqrt(m2), rel=1e-9)
    assert got["residual_skewness"] == pytest.approx((centred ** 3).mean() / m2 ** 1.5, rel=1e-7)
    assert got["residual_excess_kurtosis"] == pytest.approx((centred ** 4).mean() / m2 ** 2 - 3, rel=1e-7)
    skew = (centred ** 3).mean() / m2 ** 1.5
    kurt = (centred ** 4).mean() / m2 ** 2 - 3
    jb = len(resid) / 6 * (skew ** 2 + kurt ** 2 / 4)
    assert got["jarque_bera"] == pytest.approx(jb, rel=1e-6)
    assert got["jarque_bera_p"] == pytest.approx(math.exp(-jb / 2), rel=1e-6)


def test_cells_give_the_same_fits_as_rows(spark):
    from droughtlens.operators.models import (
        conditional_residuals,
        cross_validate_ratio,
        fold_of,
        reduce_to_cells,
        variance_inflation,
    )

    # Made-up rows whose covariate repeats within each group, so cells hold several rows.
    rng = np.random.default_rng(23)
    rows = []
    for i in range(160):
        g = i % 6
        x = float(g % 3) + (0.5 if i % 4 < 2 else 0.0)
        rows.append(("A", f"g{g}", i, x, float(0.8 + 0.3 * x + 0.4 * (g - 2.5) + rng.normal(0, 0.6))))
    rows.append(("A", "g1", 999, 1.5, None))  # a null response is left out
    df = spark.createDataFrame(rows, "zone string, grp string, rid long, x double, y double")
    cells = reduce_to_cells(df, ["zone", "grp", "x", fold_of("rid", 4).alias("_fold")], "y")
    assert cells.count() < 60
    for method in ("ml", "reml"):
        by_rows = fit_random_intercept(df, ["zone"], "grp", "y", ["x"], method)
        by_cells = fit_random_intercept(cells, ["zone"], "grp", "y", ["x"], method)
        for a, b in zip(by_rows, by_cells):
            assert a["estimate"] == pytest.approx(b["estimate"], rel=1e-9)
            assert a["tau2"] == pytest.approx(b["tau2"], rel=1e-9, abs=1e-12)
            assert a["n_obs"] == b["n_obs"] == 160
    fits = fit_random_intercept(df, ["zone"], "grp", "y", ["x"])
    r_rows = conditional_residuals(df, ["zone"], "grp", "y", ["x"], fits)[0]
    r_cells = conditional_residuals(cells, ["zone"], "grp", "y", ["x"], fits)[0]
    for k in ("residual_sd", "residual_skewness", "residual_excess_kurtosis", "jarque_bera"):
        assert r_rows[k] == pytest.approx(r_cells[k], rel=1e-6)
    cv_rows = {r["lam"]: r for r in cross_validate_ratio(df, ["zone"], "grp", "y", ["x"], "rid", folds=4)}
    cv_cells = {r["lam"]: r for r in cross_validate_ratio(cells, ["zone"], "grp", "y", ["x"], "rid", folds=4,
                                                          fold_col="_fold")}
    for lam, r in cv_rows.items():
        assert cv_cells[lam]["n"] == r["n"] == 160
        assert cv_cells[lam]["rmse"] == pytest.approx(r["rmse"], rel=1e-9)
    v_rows = {d["diagnostic"]: d["value"] for d in variance_inflation(df.where("y IS NOT NULL"), ["zone"], ["x"])}
    v_cells = {d["diagnostic"]: d["value"] for d in variance_inflation(cells, ["zone"], ["x"])}
    assert v_rows == pytest.approx(v_cells, rel=1e-9)


def test_cross_validation_matches_refitting_each_fold(spark):
    from droughtlens.operators.models import cross_validate_ratio, fold_of

    rows = _grouped_rows(17)
    df = spark.createDataFrame(rows, "zone string, grp string, rid long, x double, y double")
    grid = (0.0, 0.1, 1.0, 10.0)
    got = {r["lam"]: r for r in cross_validate_ratio(df, ["zone"], "grp", "y", ["x"], "rid", folds=3, grid=grid)}
    fold = {r.rid: r.f for r in df.select("rid", fold_of("rid", 3).alias("f")).collect()}
    live = [r for r in rows if r[3] is not None]
    assert {fold[r[2]] for r in live} == {0, 1, 2}
    for lam in grid:
        sse, n = 0.0, 0
        for f in range(3):
            train = [r for r in live if fold[r[2]] != f]
            test = [r for r in live if fold[r[2]] == f]
            xtvx, xtvy = np.zeros((2, 2)), np.zeros(2)
            for g in {r[1] for r in train}:
                part = [r for r in train if r[1] == g]
                x = np.array([[1.0, r[3]] for r in part])
                y = np.array([r[4] for r in part])
                v_inv = np.eye(len(y)) - lam / (1 + len(y) * lam) * np.ones((len(y), len(y)))
                xtvx += x.T @ v_inv @ x
                xtvy += x.T @ v_inv @ y
            beta = np.linalg.solve(xtvx, xtvy)
            for r in test:
                part = [t for t in train if t[1] == r[1]]
                u = lam / (1 + len(part) * lam) * sum(t[4] - beta[0] - beta[1] * t[3] for t in part)
                sse += (r[4] - beta[0] - beta[1] * r[3] - u) ** 2
                n += 1
        assert got[lam]["n"] == n == len(live)
        assert got[lam]["rmse"] == pytest.approx(math.sqrt(sse / n), rel=1e-9)


def test_penalized_spline_matches_dense_fit(spark):
    from droughtlens.operators.models import SMOOTHING_GRID, SPLINE_KNOTS, penalized_spline_threshold

    # Made-up response, flat then rising from x = 0.75, with repeated x values and noise.
    rng = np.random.default_rng(21)
    x = np.round(rng.uniform(-2.5, 2.5, 400), 2)
    y = 2.0 + 0.05 * x + 1.2 * np.maximum(x - 0.75, 0) + rng.normal(0, 0.15, 400)
    rows = [("Z", float(a), float(b)) for a, b in zip(x, y)] + [("Z", None, 1.0), ("Z", 0.5, None)]
    df = spark.createDataFrame(rows, "zone string, x double, y double")
    got = penalized_spline_threshold(df, ["zone"], "x", "y")[0]
    design = np.column_stack([np.ones_like(x), x] + [np.maximum(x - k, 0) for k in SPLINE_KNOTS])
    penalty = np.diag([0.0, 0.0] + [1.0] * len(SPLINE_KNOTS))
    n = len(y)
    best = None
    for s in SMOOTHING_GRID:
        system = design.T @ design + s * n * penalty
        coef = np.linalg.solve(system, design.T @ y)
        fitted = design @ coef
        edf = np.trace(design @ np.linalg.solve(system, design.T))
        gcv = n * ((y - fitted) ** 2).sum() / (n - edf) ** 2
        if best is None or gcv < best[0]:
            best = (gcv, coef, edf)
    k = int(np.argmax(best[1][2:]))
    assert got["threshold"] == SPLINE_KNOTS[k] == 0.75
    assert got["edf"] == pytest.approx(best[2], rel=1e-6)
    assert got["gcv"] == pytest.approx(best[0], rel=1e-6)
    assert got["slope_above"] - got["slope_below"] == pytest.approx(best[1][2 + k], rel=1e-6)
    assert got["slope_above"] > got["slope_below"]
    assert got["rss"] < got["rss_linear"]
    assert got["n"] == 400


def test_penalized_spline_without_upward_bend(spark):
    from droughtlens.operators.models import penalized_spline_threshold

    # Made-up noisy straight line: GCV smooths it to (nearly) a line with no real bend.
    rng = np.random.default_rng(4)
    x = np.round(rng.uniform(-2, 2, 300), 2)
    y = 3.0 - 0.5 * x + rng.normal(0, 0.2, 300)
    df = spark.createDataFrame([("Z", float(a), float(b)) for a, b in zip(x, y)], "zone string, x double, y double")
    got = penalized_spline_threshold(df, ["zone"], "x", "y")[0]
    assert got["edf"] < 3.0
    assert got["rss"] == pytest.approx(got["rss_linear"], rel=0.01)
    if got["threshold"] is not None:
        assert got["slope_above"] - got["slope_below"] < 0.05
