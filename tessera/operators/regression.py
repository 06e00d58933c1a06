"""Grouped least squares.

A regression per group is reduced to its sufficient statistics (count, sums,
cross-products) with one ordinary aggregation, which Spark pre-combines on
every executor, so a group with very many rows never has to sit in one task.
The small per-group normal equations are then solved in batches with NumPy
inside ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_list(x) -> list:
    return [x] if isinstance(x, str) else list(x)


def ols_moments(df: DataFrame, by: Sequence[str], y: str, xs: Sequence[str]) -> DataFrame:
    """Count, sums and cross-products of (1, xs, y) per group over complete rows."""
    by, xs = _as_list(by), list(xs)
    complete = F.col(y).isNotNull()
    for x in xs:
        complete = complete & F.col(x).isNotNull()
    d = df.where(complete)
    names = ["1", *xs]
    cols = {"1": F.lit(1.0), **{x: F.col(x).cast("double") for x in xs}}
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(y) * F.col(y)).alias("s_yy"),
            F.sum(F.col(y)).alias("s_y")]
    for i, a in enumerate(names):
        aggs.append(F.sum(cols[a] * F.col(y)).alias(f"s_y_{i}"))
        for j in range(i, len(names)):
            aggs.append(F.sum(cols[a] * cols[names[j]]).alias(f"s_{i}_{j}"))
    return d.groupBy(*by).agg(*aggs)


def solve_ols(moments: DataFrame, by: Sequence[str], k: int, min_obs: int,
              coef_names: Sequence[str], t_names: Sequence[str]) -> DataFrame:
    """Coefficients, classical t-statistics and R-squared from ``ols_moments`` rows.

    ``k`` counts the regressors including the constant.  Groups with fewer
    than ``min_obs`` rows get no row; a singular design gives null estimates.
    """
    by = _as_list(by)
    key_fields = [f for f in moments.schema.fields if f.name in by]
    out_schema = T.StructType(key_fields + [T.StructField(n, T.DoubleType()) for n in coef_names]
                              + [T.StructField(n, T.DoubleType()) for n in t_names]
                              + [T.StructField("r2", T.DoubleType()), T.StructField("n_obs", T.LongType())])

    def solve(batches):
        for pdf in batches:
            pdf = pdf[pdf["n"] >= min_obs]
            if pdf.empty:
                continue
            g = len(pdf)
            xtx = np.zeros((g, k, k))
            xty = np.zeros((g, k))
            for i in range(k):
                xty[:, i] = pdf[f"s_y_{i}"].to_numpy(float)
                for j in range(i, k):
                    v = pdf[f"s_{i}_{j}"].to_numpy(float)
                    xtx[:, i, j] = v
                    xtx[:, j, i] = v
            n = pdf["n"].to_numpy(float)
            ok = np.linalg.matrix_rank(xtx) == k
            inv = np.full_like(xtx, np.nan)
            if ok.any():
                inv[ok] = np.linalg.inv(xtx[ok])
            beta = np.einsum("gij,gj->gi", inv, xty)
            syy = pdf["s_yy"].to_numpy(float)
            ssr = syy - np.einsum("gi,gi->g", beta, xty)
            sst = syy - pdf["s_y"].to_numpy(float) ** 2 / n
            with np.errstate(divide="ignore", invalid="ignore"):
                s2 = ssr / (n - k)
                se = np.sqrt(s2[:, None] * np.einsum("gii->gi", inv))
                tstat = beta / se
                r2 = 1.0 - ssr / sst
            res = pdf[by].reset_index(drop=True).copy()
            for i, name in enumerate(coef_names):
                res[name] = beta[:, i]
            for i, name in enumerate(t_names):
                res[name] = tstat[:, i]
            res["r2"] = r2
            res["n_obs"] = pdf["n"].to_numpy(np.int64)
            yield res

    return moments.mapInPandas(solve, out_schema)


def grouped_ols(df: DataFrame, by: Sequence[str], y: str, xs: Sequence[str], min_obs: int,
                coef_names: Sequence[str], t_names: Sequence[str]) -> DataFrame:
    """OLS of ``y`` on a constant and ``xs`` for every group."""
    mom = ols_moments(df, by, y, xs)
    return solve_ols(mom, by, len(xs) + 1, min_obs, coef_names, t_names)
