"""Models against NumPy: least squares, ridge and lasso objectives, the
gradient-descent fits, the perceptron, PCA and the singular spectrum."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import data_dir
from kestrel.models import linear as L
from kestrel.models import spectrum as SP
from kestrel.plans import messages, wine


def _train_z(spark):
    z = wine._standardized(spark, data_dir()).filter(F.col("split") == "train")
    rows = z.select("z", "label").collect()
    return np.array([r["z"] for r in rows]), np.array([r["label"] for r in rows])


def _coef(df):
    d = {r["term"]: r["coefficient"] for r in df.collect()}
    return d["intercept"], np.array([d[f"x{k}"] for k in range(1, 12)])


def test_least_squares_matches_numpy(spark):
    x, y = _train_z(spark)
    sol, *_ = np.linalg.lstsq(np.hstack([np.ones((len(x), 1)), x]), y, rcond=None)
    b, w = _coef(wine.wine_least_squares(spark, data_dir()))
    assert b == pytest.approx(sol[0], rel=1e-8)
    assert w == pytest.approx(sol[1:], rel=1e-6, abs=1e-9)


def test_ridge_matches_closed_form(spark):
    x, y = _train_z(spark)
    n = len(x)
    xc, yc = x - x.mean(axis=0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc / n + 0.001 * np.eye(x.shape[1]), xc.T @ yc / n)
    b = y.mean() - x.mean(axis=0) @ w
    gb, gw = _coef(wine.wine_ridge(spark, data_dir()))
    assert gb == pytest.approx(b, rel=1e-6)
    assert gw == pytest.approx(w, rel=1e-5, abs=1e-7)


def test_lasso_is_optimal(spark):
    x, y = _train_z(spark)
    n = len(x)

    def objective(b, w):
        return ((y - b - x @ w) ** 2).sum() / (2 * n) + 0.001 * np.abs(w).sum()
    b, w = _coef(wine.wine_lasso(spark, data_dir()))
    base = objective(b, w)
    rng = np.random.default_rng(0)
    for _ in range(50):
        step = rng.normal(scale=1e-3, size=w.shape)
        assert objective(b, w + step) >= base - 1e-9
    # Subgradient optimality at the solution.
    grad = -(x.T @ (y - b - x @ w)) / n
    for g, c in zip(grad, w):
        if abs(c) > 1e-8:
            assert g + 0.001 * np.sign(c) == pytest.approx(0.0, abs=1e-4)
        else:
            assert abs(g) <= 0.001 + 1e-4


def test_logistic_gd_matches_numpy(spark):
    x, label = _train_z(spark)
    y = (label >= 6).astype(float)
    b, w = 0.0, np.zeros(x.shape[1])
    for t in range(1, 101):
        p = 1 / (1 + np.exp(-(b + x @ w)))
        gb, gw = (p - y).mean(), ((p - y)[:, None] * x).mean(axis=0) + 0.001 * w
        b, w = b - gb / np.sqrt(t), w - gw / np.sqrt(t)
    gb_, gw_ = _coef(wine.wine_logistic_gd(spark, data_dir()))
    assert gb_ == pytest.approx(b, rel=1e-8)
    assert gw_ == pytest.approx(w, rel=1e-7, abs=1e-10)


def test_line_fit_matches_numpy(spark):
    pts = wine.wine_points(spark, data_dir()).select(F.col("features")[9].alias("x"), "label").collect()
    x = np.array([r["x"] for r in pts])
    y = np.array([r["label"] for r in pts])
    w = b = 0.0
    want = {}
    for t in range(1, 1001):
        e = w * x + b - y
        w, b = w - 0.01 * 2 * (e * x).mean(), b - 0.01 * 2 * e.mean()
        if t % 10 == 0:
            want[t] = (w, b, ((w * x + b - y) ** 2).mean())
    got = {r["step"]: (r["w"], r["b"], r["loss"]) for r in wine.sulphates_line_fit(spark, data_dir()).collect()}
    assert sorted(got) == sorted(want)
    for t in want:
        assert got[t] == pytest.approx(want[t], rel=1e-9)


def test_perceptron_separates_separable_points(spark):
    # Made-up separable points with a bias column: x1 < 2 is class +1.
    rows = [([1.0, 0.5, 1.0], 1.0), ([1.0, 1.0, 0.0], 1.0), ([1.0, 3.0, 1.0], -1.0), ([1.0, 4.0, 2.0], -1.0),
            ([1.0, 1.5, 3.0], 1.0), ([1.0, 2.5, 0.5], -1.0)]
    df = spark.createDataFrame(rows, "x array<double>, y double")
    epochs = L.fit_perceptron(df, 3, "x", "y", 200)
    assert epochs[-1][3] and epochs[-1][1] == 0
    w = np.array(epochs[-1][2])
    assert all(y * (np.array(x) @ w) > 0 for x, y in rows)


def test_wine_pca_matches_numpy(spark):
    x, _ = _train_z(spark)
    vals = np.linalg.eigvalsh(np.cov(x.T))[::-1]
    got = wine.wine_pca(spark, data_dir()).collect()
    ev = {r["component"]: r["variance"] for r in got}
    assert [ev[c] for c in range(1, 12)] == pytest.approx(vals.tolist(), rel=1e-7, abs=1e-9)
    for c in range(1, 12):
        load = np.array([r["loading"] for r in sorted(got, key=lambda r: r["feature"]) if r["component"] == c])
        assert np.linalg.norm(load) == pytest.approx(1.0)
        assert load[np.argmax(np.abs(load))] > 0


def test_singular_spectrum_matches_numpy(spark):
    entries = spark.createDataFrame([(0, 0, 1.0), (0, 2, 2.0), (1, 1, 3.0), (2, 0, -1.0), (2, 2, 1.0), (3, 1, 0.5)],
                                    "i long, j int, v double")
    a = np.zeros((4, 3))
    for i, j, v in entries.collect():
        a[i, j] = v
    want = np.linalg.svd(a, compute_uv=False)
    assert SP.singular_values(entries) == pytest.approx(want, rel=1e-9)


def test_sparse_pca_matches_dense(spark):
    rng = np.random.default_rng(1)
    a = np.where(rng.random((30, 6)) < 0.4, rng.normal(size=(30, 6)), 0.0)
    a[:, 5] = 0.0
    entries = spark.createDataFrame([(i, j, float(a[i, j])) for i in range(30) for j in range(6) if a[i, j] != 0],
                                    "i long, j int, v double")
    pca = SP.fit_sparse_pca(entries, 30, 3)
    z = (a[:, :5] - a[:, :5].mean(axis=0)) / a[:, :5].std(axis=0, ddof=1)
    vals, vecs = np.linalg.eigh(np.cov(z.T))
    assert pca["values"] == pytest.approx(vals[::-1][:3], rel=1e-8)
    rows = spark.createDataFrame([(i,) for i in range(30)], "i long")
    proj = {r["i"]: r["features"] for r in SP.project_sparse(spark, entries, rows, pca).collect()}
    want = z @ pca["loadings"]
    for i in range(30):
        assert proj[i] == pytest.approx(want[i].tolist(), rel=1e-7, abs=1e-9)


def test_term_hashes_and_tfidf_match_python(spark):
    from kestrel.functions.hashing import term_bucket
    import collections
    import math
    clean = messages._clean(spark, data_dir()).collect()
    counts = collections.Counter()
    for r in clean:
        for t in r["tokens"]:
            counts[(r["msg_id"], term_bucket(t))] += 1
    got = {(r["msg_id"], r["bucket"]): r["count"] for r in messages.message_term_hashes(spark, data_dir()).collect()}
    assert got == dict(counts)
    n = len(clean)
    df = collections.Counter(b for (_, b) in counts)
    tfidf = {(r["msg_id"], r["bucket"]): r["weight"] for r in messages.message_tfidf(spark, data_dir()).collect()}
    for key, c in counts.items():
        assert tfidf[key] == pytest.approx(c * math.log((n + 1) / (df[key[1]] + 1)), abs=1e-8)


def test_spam_models_beat_majority_rate(spark):
    q = {r["split"]: r for r in messages.spam_logistic(spark, data_dir()).collect()}
    test, train = q["test"], q["train"]
    majority = max(train["spam"], train["rows"] - train["spam"]) / train["rows"]
    assert test["accuracy"] >= majority
    svm = {r["split"]: r for r in messages.spam_linear_svm(spark, data_dir()).collect()}
    assert svm["test"]["accuracy"] >= majority
    cm = messages.spam_confusion_matrix(spark, data_dir()).collect()
    assert len(cm) == 4 and sum(r["rows"] for r in cm) == test["rows"]


def test_spectrum_running_shares(spark):
    vals = np.array([4.0, 3.0, 2.0, 1.0])
    rows = SP.spectrum_rows(spark, vals, top=3).collect()
    assert [r["i"] for r in rows] == [1, 2, 3]
    assert [r["share"] for r in rows] == pytest.approx([0.4, 0.7, 0.9])
    assert [r["squared_share"] for r in rows] == pytest.approx([16 / 30, 25 / 30, 29 / 30])


def test_regression_metrics_formulas(spark):
    # Made-up labels and predictions.
    rows = [(3.0, 2.5), (5.0, 5.5), (4.0, 4.0), (6.0, 5.0)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    m = L.regression_metrics(df, mean_label=4.5).first()
    y, p = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    sse, sst = ((y - p) ** 2).sum(), ((y - 4.5) ** 2).sum()
    assert (m["rows"], m["sse"], m["mse"], m["sst"]) == (4, pytest.approx(sse), pytest.approx(sse / 4), pytest.approx(sst))
    assert m["r2"] == pytest.approx(1 - sse / sst)


def test_saved_spam_model_is_reused_with_same_results(spark):
    from kestrel.session import state_folder
    from kestrel.sources import fs
    from kestrel.sources.tables import table_signature
    first = sorted(map(tuple, messages.spam_classifier_training(spark, data_dir()).collect()))
    state = state_folder(spark, "spam_logistic_model", table_signature(spark, data_dir(), "messages"),
                         messages.SEED, messages.TEST_PERCENT, 5000, messages.LOGISTIC_REG, messages.LOGISTIC_ITERS)
    assert fs.committed_attempt(spark, state) is not None
    again = sorted(map(tuple, messages.spam_logistic(spark, data_dir()).collect()))
    assert again == first


def test_sparse_pca_with_no_varying_column(spark):
    entries = spark.createDataFrame([(0, 0, 1.0), (1, 0, 1.0)], "i long, j int, v double")
    pca = SP.fit_sparse_pca(entries, 2, 3)
    rows = spark.createDataFrame([(0,), (1,)], "i long")
    got = SP.project_sparse(spark, entries, rows, pca).collect()
    assert [r["features"] for r in got] == [[], []]
