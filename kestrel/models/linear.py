"""Labelled points, standardization and linear models.

Points are ``(id, label double, features array<double>)``. Statistics and
gradients are single aggregations over the points; the driver only keeps
the handful of coefficients between passes. Closed-form and penalized
least squares use ``pyspark.ml.regression.LinearRegression``.
"""

from __future__ import annotations

import math

import numpy as np

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.models.spectrum import covariance

# A plain decimal number, optionally signed, optionally in exponent form.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_points(lines: DataFrame, id_col: str, value: str = "value", sep: str = ";",
                 n_fields: int = 12) -> DataFrame:
    """Delimited numeric lines to points; the last field is the label.

    A line is kept only with exactly ``n_fields`` fields that are all, once
    trimmed, decimal numbers; headers, blanks, short rows and ``NA`` drop out.
    """
    parts = F.split(F.col(value), sep)
    ok = (F.size(parts) == n_fields) & F.forall(parts, lambda p: F.trim(p).rlike(DECIMAL))
    nums = F.transform(parts, lambda p: F.trim(p).cast("double"))
    return (lines.filter(ok).select(id_col, nums.alias("_n"))
            .select(id_col, F.element_at("_n", -1).alias("label"),
                    F.slice("_n", 1, n_fields - 1).alias("features")))


def dot(vec: Column, weights: list[float]) -> Column:
    """``vec . weights`` for an array column and constant weights, written
    out term by term."""
    total = F.lit(0.0)
    for k, w in enumerate(weights):
        total = total + vec[k] * F.lit(float(w))
    return total


def feature_stats(points: DataFrame, n: int, features: str = "features") -> list[tuple[float, float]]:
    """Per-feature (mean, sample standard deviation) in one aggregation."""
    aggs = []
    for k in range(n):
        aggs += [F.avg(F.col(features)[k]), F.stddev_samp(F.col(features)[k])]
    r = points.agg(*aggs).first()
    return [(r[2 * k] or 0.0, r[2 * k + 1] or 0.0) for k in range(n)]


def standardize(vec: Column, stats: list[tuple[float, float]]) -> Column:
    """``(x - mean) / std`` per feature with given statistics; 0 where std is 0
    (or undefined)."""
    out = []
    for k, (m, sd) in enumerate(stats):
        if not sd or math.isnan(sd):
            out.append(F.lit(0.0))
        else:
            out.append((vec[k] - F.lit(float(m))) / F.lit(float(sd)))
    return F.array(*out)


def column_summary(points: DataFrame, n: int, features: str = "features",
                   label: str = "label") -> DataFrame:
    """``(index, min, max, mean, variance)`` for features 1..n and the label
    (index n + 1); variance is the sample variance."""
    vals = F.concat(F.col(features), F.array(F.col(label)))
    long = points.select(F.posexplode(vals).alias("pos", "x"))
    return (long.groupBy((F.col("pos") + 1).cast("int").alias("index"))
            .agg(F.min("x").alias("min"), F.max("x").alias("max"), F.avg("x").alias("mean"),
                 F.var_samp("x").alias("variance")))


def _with_vector(df: DataFrame, features: str) -> DataFrame:
    return df.withColumn("_vec", array_to_vector(F.col(features)))


def fit_least_squares(train: DataFrame, features: str = "z", label: str = "label",
                      l1: float = 0.0, l2: float = 0.0, iters: int = 1000,
                      n_features: int | None = None):
    """Linear regression with intercept minimizing
    ``1/(2n) sum (label - b - w.x)^2 + l1 |w|_1 + l2 / 2 |w|^2``.

    Without an L1 term the normal equations are solved exactly from one
    aggregation of first and second moments (a small p x p system). With
    one, ``LinearRegression``'s OWL-QN iterates; its L1 term is on the scale
    above (its L2 term is not, hence the exact path for ridge). Returns
    ``(intercept, [w...])``.
    """
    if n_features is None:
        first = train.select(features).first()
        if first is None:
            return None, []
        n_features = len(first[0])
    p = n_features
    if not l1:
        both = train.select(F.concat(F.col(features), F.array(F.col(label))).alias("_v"))
        cov, mean, n = covariance(both, "_v", p + 1)
        if n == 0:
            # No training rows: the coefficients are undefined.
            return None, [None] * p
        scale = (n - 1) / n
        szz, szy = cov[:p, :p] * scale, cov[:p, p] * scale
        a = szz + l2 * np.eye(p)
        w, *_ = np.linalg.lstsq(a, szy, rcond=None)
        b = float(mean[p] - mean[:p] @ w)
        return b, [float(x) for x in w]
    reg, alpha = (l1 + l2, l1 / (l1 + l2)) if l2 else (l1, 1.0)
    if l2:
        raise ValueError("elastic net is not supported: the L2 part would be rescaled")
    if train.limit(1).count() == 0:
        return None, [None] * p
    lr = LinearRegression(featuresCol="_vec", labelCol=label, fitIntercept=True, standardization=False,
                          regParam=reg, elasticNetParam=alpha, maxIter=iters, tol=1e-10)
    model = lr.fit(_with_vector(train, features))
    return float(model.intercept), [float(x) for x in model.coefficients]


def predict(df: DataFrame, intercept: float | None, weights: list[float], features: str = "z") -> Column:
    """``b + w . x`` for a constant model (null when the model is undefined)."""
    if intercept is None:
        return F.lit(None).cast("double")
    return F.lit(intercept) + dot(F.col(features), weights)


def regression_metrics(scored: DataFrame, mean_label: float, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """``rows, sse, mse, sst, r2``; SST is taken about ``mean_label``."""
    err = F.col(label) - F.col(prediction)
    dev = F.col(label) - F.lit(mean_label).cast("double")
    return (scored.agg(F.count(F.lit(1)).alias("rows"), F.sum(err * err).alias("sse"),
                       F.sum(dev * dev).alias("sst"))
            .select("rows", "sse", F.try_divide(F.col("sse"), F.col("rows")).alias("mse"), "sst",
                    (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("sst"))).alias("r2")))


def _num(x: float) -> str:
    return f"CAST({float(x)!r} AS DOUBLE)"


def dot_expr(vec: str, weights: list[float]) -> str:
    """SQL text of ``vec . weights`` as plain arithmetic, so that it compiles
    into the generated code of the stage (no lambda functions)."""
    return "(" + " + ".join(f"{vec}[{k}] * {_num(w)}" for k, w in enumerate(weights)) + ")"


def fit_logistic_gd(train: DataFrame, n: int, features: str = "z", target: str = "y",
                    steps: int = 100, reg: float = 0.001) -> tuple[float, list[float]]:
    """Logistic regression by full-batch gradient descent from zero with
    step ``1 / sqrt(t)``: ``g_b = mean(p - y)``, ``g_w = mean((p - y) x) + reg w``.
    One aggregation per step."""
    b, w = 0.0, [0.0] * n
    for t in range(1, steps + 1):
        e = f"(1.0D / (1.0D + exp(-({_num(b)} + {dot_expr(features, w)}))) - {target})"
        aggs = [F.expr("count(1)"), F.expr(f"sum({e})")]
        aggs += [F.expr(f"sum({e} * {features}[{k}])") for k in range(n)]
        r = train.agg(*aggs).first()
        m = r[0] or 1
        step = 1.0 / math.sqrt(t)
        gb = (r[1] or 0.0) / m
        gw = [(r[2 + k] or 0.0) / m + reg * w[k] for k in range(n)]
        b -= step * gb
        w = [w[k] - step * gw[k] for k in range(n)]
    return b, w


def fit_perceptron(points: DataFrame, n: int, features: str = "x", target: str = "y",
                   max_epochs: int = 50) -> list[tuple[int, int, list[float], bool]]:
    """Batch perceptron from all-ones weights: per epoch, the points with
    ``y (w . x) <= 0`` are mistakes and ``w += sum(y x)`` over them; stops
    after a clean epoch or ``max_epochs``. One aggregation per epoch.
    Returns ``(epoch, mistakes, weights, converged)`` per epoch run."""
    w = [1.0] * n
    out = []
    for epoch in range(1, max_epochs + 1):
        wrong = f"({target} * {dot_expr(features, w)} <= 0)"
        aggs = [F.expr(f"count_if({wrong})")]
        aggs += [F.expr(f"sum(CASE WHEN {wrong} THEN {target} * {features}[{k}] ELSE 0.0D END)")
                 for k in range(n)]
        r = points.agg(*aggs).first()
        k = int(r[0] or 0)
        w = [w[i] + (r[1 + i] or 0.0) for i in range(n)]
        out.append((epoch, k, list(w), k == 0))
        if k == 0:
            break
    return out


def line_fit_gd(points: DataFrame, x: str, y: str, rate: float = 0.01, steps: int = 1000,
                every: int = 10) -> DataFrame:
    """Fit ``y = w x + b`` from zero by gradient descent on the mean squared
    error, ``w -= rate * 2 mean(e x)``, ``b -= rate * 2 mean(e)`` with
    ``e = w x + b - y``. The data is summarized by one aggregation into five
    moments; the steps then run as one array expression, and every
    ``every``-th step is reported as ``(step, w, b, loss)``, the loss being
    the mean of ``e^2`` after that step."""
    mom = points.agg(F.count(F.lit(1)).cast("double").alias("n"), F.avg(x).alias("mx"),
                     F.avg(F.col(x) * F.col(x)).alias("mxx"), F.avg(y).alias("my"),
                     F.avg(F.col(x) * F.col(y)).alias("mxy"), F.avg(F.col(y) * F.col(y)).alias("myy"))
    row_type = "struct<step:int,w:double,b:double,loss:double>"
    start = F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("b"),
                     F.array().cast(f"array<{row_type}>").alias("out"))

    def loss(w, b):
        return (w * w * F.col("mxx") + b * b + F.col("myy") + 2 * w * b * F.col("mx")
                - 2 * w * F.col("mxy") - 2 * b * F.col("my"))

    def advance(acc, t):
        w0, b0 = acc["w"], acc["b"]
        gw = 2 * (w0 * F.col("mxx") + b0 * F.col("mx") - F.col("mxy"))
        gb = 2 * (w0 * F.col("mx") + b0 - F.col("my"))
        w1, b1 = w0 - rate * gw, b0 - rate * gb
        row = F.struct(t.cast("int").alias("step"), w1.alias("w"), b1.alias("b"),
                       loss(w1, b1).alias("loss"))
        out = F.when(t % every == 0, F.concat(acc["out"], F.array(row))).otherwise(acc["out"])
        return F.struct(w1.alias("w"), b1.alias("b"), out.alias("out"))

    path = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, advance)
    return mom.filter(F.col("n") > 0).select(F.explode(path["out"]).alias("s")).select("s.*")
