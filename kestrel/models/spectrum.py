"""Singular values and principal components from a distributed Gram matrix.

For a matrix with many rows and a bounded number of columns n, the Gram
matrix ``A^T A`` (or the covariance) is summed across the cluster; only
that n x n matrix, whose size does not grow with the row count, reaches
the driver for the small eigen-solve.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.matrix import half_gram


def gram_dense(entries: DataFrame) -> tuple[np.ndarray, list[int]]:
    """``A^T A`` of coordinate entries ``(i, j, v)`` as a dense matrix over
    the columns that hold any entry, with those column ids. It is solved on the
    driver, so the number of columns must have a bound, like that of term buckets."""
    cols = sorted(r[0] for r in entries.select("j").distinct().collect())
    pos = {c: k for k, c in enumerate(cols)}
    dense = np.zeros((len(cols), len(cols)))
    # At most half of (active columns)^2 cells, fetched in Arrow batches.
    cells = half_gram(entries).toPandas()
    if len(cells):
        a, b = (cells[c].map(pos).to_numpy() for c in ("j1", "j2"))
        dense[a, b] = dense[b, a] = cells["v"].to_numpy()
    return dense, cols


def singular_values(entries: DataFrame) -> np.ndarray:
    """All nonzero singular values, descending."""
    dense, _ = gram_dense(entries)
    if dense.size == 0:
        return np.zeros(0)
    eig = np.linalg.eigvalsh((dense + dense.T) / 2)[::-1]
    tol = max(eig.max(), 0.0) * max(dense.shape) * np.finfo(float).eps
    eig = eig[eig > tol]
    return np.sqrt(eig)


def spectrum_rows(spark: SparkSession, values: np.ndarray, top: int = 100) -> DataFrame:
    """``(i, value, share, squared_share)`` for the ``top`` largest values;
    shares are running sums over the sum of all values (or of their squares)."""
    total, total_sq = float(values.sum()), float((values ** 2).sum())
    csum, csq = np.cumsum(values), np.cumsum(values ** 2)
    rows = [(i + 1, float(values[i]), float(csum[i] / total), float(csq[i] / total_sq))
            for i in range(min(top, len(values)))]
    return spark.createDataFrame(rows, "i int, value double, share double, squared_share double")


def covariance(df: DataFrame, vec: str, n: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sample covariance (n x n) and mean of an ``array<double>`` column of
    length n, summed in one aggregation."""
    x = [F.col(vec)[a] for a in range(n)]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(x[a]).alias(f"s{a}") for a in range(n)]
    aggs += [F.sum(x[a] * x[b]).alias(f"p{a}_{b}") for a in range(n) for b in range(a, n)]
    r = df.agg(*aggs).first()
    m = int(r["n"])
    s = np.array([r[f"s{a}"] or 0.0 for a in range(n)])
    p = np.zeros((n, n))
    for a in range(n):
        for b in range(a, n):
            p[a, b] = p[b, a] = r[f"p{a}_{b}"] or 0.0
    mean = s / max(m, 1)
    cov = (p - m * np.outer(mean, mean)) / max(m - 1, 1)
    return cov, mean, m


def principal_components(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors (columns) by eigenvalue descending, each signed so
    that its entry of largest absolute value is positive."""
    vals, vecs = np.linalg.eigh((cov + cov.T) / 2)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for c in range(vecs.shape[1]):
        k = int(np.argmax(np.abs(vecs[:, c])))
        if vecs[k, c] < 0:
            vecs[:, c] = -vecs[:, c]
    return vals, vecs


def fit_sparse_pca(entries: DataFrame, n_rows: int, k: int) -> dict:
    """Principal components of standardized sparse rows.

    ``entries`` are the training rows' nonzero ``(i, j, v)``; every one of
    the ``n_rows`` rows counts, empty ones too. Columns are centred on their
    mean and divided by their sample deviation (constant columns drop out),
    so the covariance is ``(G - n mu mu^T) / ((n - 1) sigma sigma^T)`` with
    ``G = A^T A`` summed on the cluster. Returns the columns kept, their
    means and deviations, the top ``k`` eigenvalues and unit loadings
    (largest entry of each positive).
    """
    stats = entries.groupBy("j").agg(F.sum("v").alias("s"), F.sum(F.col("v") * F.col("v")).alias("q"))
    rows = sorted(stats.collect(), key=lambda r: r["j"])
    n = float(n_rows)
    cols, mu, sd = [], [], []
    for r in rows:
        m = r["s"] / n
        var = (r["q"] - n * m * m) / (n - 1) if n > 1 else 0.0
        if var > 0:
            cols.append(r["j"])
            mu.append(m)
            sd.append(np.sqrt(var))
    kept = entries.join(entries.sparkSession.createDataFrame([(c,) for c in cols], "j int"), "j", "left_semi")
    dense, active = gram_dense(kept)
    pos = {c: a for a, c in enumerate(cols)}
    at = [pos[c] for c in active]
    g = np.zeros((len(cols), len(cols)))
    g[np.ix_(at, at)] = dense
    mu_a, sd_a = np.array(mu), np.array(sd)
    cov = (g - n * np.outer(mu_a, mu_a)) / (n - 1) / np.outer(sd_a, sd_a)
    vals, vecs = principal_components(cov)
    k = min(k, len(cols))
    return {"cols": cols, "mean": mu_a, "std": sd_a, "values": vals[:k], "loadings": vecs[:, :k]}


def project_sparse(spark: SparkSession, entries: DataFrame, rows: DataFrame, pca: dict,
                   key: str = "i") -> DataFrame:
    """Scores of every row of ``rows`` (``key``) on the fitted components:
    ``z . V = sum_j v_j V_j / sigma_j - sum_j mu_j V_j / sigma_j``. The
    loadings table (kept columns x components, a bounded size) is broadcast
    and joined to the nonzero entries; rows without entries get the offset."""
    if not pca["cols"] or pca["loadings"].shape[1] == 0:
        # Nothing varies in the training rows: every score vector is empty.
        return rows.withColumn("features", F.array().cast("array<double>"))
    v = pca["loadings"] / pca["std"][:, None]
    offset = -(pca["mean"][:, None] * v).sum(axis=0)
    k = v.shape[1]
    # One column per component keeps the products and sums in generated code.
    schema = "j int, " + ", ".join(f"w{c} double" for c in range(k))
    load = spark.createDataFrame(
        [(int(col),) + tuple(float(x) for x in v[a]) for a, col in enumerate(pca["cols"])], schema)
    summed = (entries.join(F.broadcast(load), "j").groupBy(key)
              .agg(F.array(*[F.sum(F.col("v") * F.col(f"w{c}")) for c in range(k)]).alias("p")))
    base = F.array(*[F.lit(float(o)) for o in offset])
    return (rows.join(summed, key, "left")
            .select("*", F.when(F.col("p").isNull(), base)
                    .otherwise(F.zip_with("p", base, lambda a, b: a + b)).alias("features"))
            .drop("p"))
