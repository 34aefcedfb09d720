"""Jobs on semicolon-separated wine measurements: labelled points, feature
statistics, a repeatable split, standardization, least squares with and
without penalties, gradient-descent fits, a perceptron and PCA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import holdout_split
from kestrel.models import linear as L
from kestrel.models import spectrum as SP
from kestrel.session import right_size
from kestrel.sources.tables import read_table

N_FEATURES = 11
SEED = 42
TEST_PERCENT = 20
SULPHATES = 9          # zero-based position of sulphates among the features
GOOD_QUALITY = 6       # a wine is good when its quality is at least this
LASSO_L1 = 0.001
RIDGE_L2 = 0.001
TERMS = ["intercept"] + [f"x{k}" for k in range(1, N_FEATURES + 1)]


def wine_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_no, label, features)`` of every well-formed line."""
    return L.parse_points(read_table(spark, data_dir, "wine_lines"), "line_no")


def _split_points(spark, data_dir):
    pts = wine_points(spark, data_dir)
    return pts.withColumn("split", holdout_split(F.col("line_no"), SEED, TEST_PERCENT))


def _standardized(spark, data_dir):
    pts = _split_points(spark, data_dir)
    stats = L.feature_stats(pts.filter(F.col("split") == "train"), N_FEATURES)
    return pts.withColumn("z", L.standardize(F.col("features"), stats))


def _terms(spark, intercept, weights):
    rows = list(zip(TERMS, [intercept] + list(weights)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def wine_labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and 11 features of every well-formed line."""
    return wine_points(spark, data_dir)


def wine_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum, mean and sample variance of each feature and the label."""
    return L.column_summary(wine_points(spark, data_dir), N_FEATURES)


def wine_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 split by a hash of seed and line number."""
    return _split_points(spark, data_dir).select("line_no", "split")


def wine_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point centred and scaled by the training statistics."""
    return _standardized(spark, data_dir).select("line_no", "split", "label", "z")


def _fit(spark, data_dir, l1=0.0, l2=0.0):
    z = _standardized(spark, data_dir)
    b, w = L.fit_least_squares(z.filter(F.col("split") == "train"), "z", "label", l1=l1, l2=l2,
                               n_features=N_FEATURES)
    return z, b, w


def wine_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares coefficients on the standardized scale."""
    _, b, w = _fit(spark, data_dir)
    return _terms(spark, b, w)


def wine_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1-penalized (0.001) least squares coefficients."""
    _, b, w = _fit(spark, data_dir, l1=LASSO_L1)
    return _terms(spark, b, w)


def wine_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-penalized (0.001) least squares coefficients."""
    _, b, w = _fit(spark, data_dir, l2=RIDGE_L2)
    return _terms(spark, b, w)


def _mean_label(z):
    m = z.agg(F.avg("label")).first()[0]
    return None if m is None else float(m)


def wine_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out points scored by the least squares model."""
    z, b, w = _fit(spark, data_dir)
    return z.filter(F.col("split") == "test").select(
        "line_no", "label", L.predict(z, b, w, "z").alias("prediction"))


def wine_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """SSE, MSE, SST (about the mean label of all points) and R-squared on
    held-out points."""
    z, b, w = _fit(spark, data_dir)
    test = z.filter(F.col("split") == "test").withColumn("prediction", L.predict(z, b, w, "z"))
    return L.regression_metrics(test, _mean_label(z))


def wine_regression_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of least squares, lasso and ridge fitted on the same
    standardized training points."""
    z = _standardized(spark, data_dir)
    train, test = z.filter(F.col("split") == "train"), z.filter(F.col("split") == "test")
    mean_label = _mean_label(z)
    out = None
    for name, l1, l2 in (("linear", 0.0, 0.0), ("lasso", LASSO_L1, 0.0), ("ridge", 0.0, RIDGE_L2)):
        b, w = L.fit_least_squares(train, "z", "label", l1=l1, l2=l2, n_features=N_FEATURES)
        m = L.regression_metrics(test.withColumn("prediction", L.predict(test, b, w, "z")), mean_label)
        m = m.select(F.lit(name).alias("model"), F.col("rows").alias("test_rows"), "sse", "mse", "sst", "r2")
        out = m if out is None else out.unionByName(m)
    return out


def wine_logistic_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression for good wine by 100 decaying gradient steps."""
    z = _standardized(spark, data_dir)
    train = (z.filter(F.col("split") == "train")
             .select("z", (F.col("label") >= GOOD_QUALITY).cast("double").alias("y")))
    train = right_size(train, train.count()).persist()
    b, w = L.fit_logistic_gd(train, N_FEATURES, "z", "y", steps=100, reg=0.001)
    train.unpersist()
    return _terms(spark, b, w)


def wine_perceptron(spark: SparkSession, data_dir: str, max_epochs: int = 50) -> DataFrame:
    """Batch perceptron on unscaled features with a bias term."""
    pts = wine_points(spark, data_dir).select(
        F.concat(F.array(F.lit(1.0)), F.col("features")).alias("x"),
        F.when(F.col("label") >= GOOD_QUALITY, 1.0).otherwise(-1.0).alias("y"))
    pts = right_size(pts, pts.count()).persist()
    epochs = L.fit_perceptron(pts, N_FEATURES + 1, "x", "y", max_epochs)
    pts.unpersist()
    return spark.createDataFrame(epochs, "epoch int, mistakes bigint, weights array<double>, converged boolean")


def sulphates_line_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """``quality = w * sulphates + b`` by 1000 gradient steps; every 10th step."""
    pts = wine_points(spark, data_dir).select(F.col("features")[SULPHATES].alias("x"),
                                              F.col("label").alias("y"))
    return L.line_fit_gd(pts, "x", "y", rate=0.01, steps=1000, every=10)


def wine_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components of the standardized training features: loadings
    and eigenvalues, each component signed so its largest entry is positive."""
    z = _standardized(spark, data_dir).filter(F.col("split") == "train")
    cov, _, _ = SP.covariance(z, "z", N_FEATURES)
    vals, vecs = SP.principal_components(cov)
    rows = [(c + 1, f + 1, float(vecs[f, c]), float(vals[c]))
            for c in range(N_FEATURES) for f in range(N_FEATURES)]
    return spark.createDataFrame(rows, "component int, feature int, loading double, variance double")
