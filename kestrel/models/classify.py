"""Binary classifiers on vector features, and their quality measures.

Fitting uses ``pyspark.ml`` estimators (distributed gradient and L-BFGS /
OWL-QN steps). Quality is one aggregation per split: row and positive
counts, accuracy, and the area under the ROC curve of a score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_logistic(train: DataFrame, features: str = "features", label: str = "label",
                 reg: float = 0.001, iters: int = 100):
    """L2-regularized logistic regression with intercept, by L-BFGS."""
    lr = LogisticRegression(featuresCol=features, labelCol=label, regParam=reg,
                            elasticNetParam=0.0, maxIter=iters, fitIntercept=True)
    return lr.fit(train)


def fit_svm(train: DataFrame, features: str = "features", label: str = "label",
            reg: float = 0.001, iters: int = 100):
    """Linear SVM (hinge loss, L2 penalty) with intercept."""
    svm = LinearSVC(featuresCol=features, labelCol=label, regParam=reg, maxIter=iters,
                    fitIntercept=True)
    return svm.fit(train)


def fit_text_classifier(train: DataFrame, tokens: str, label: str, buckets: int = 5000, reg: float = 0.001,
                        iters: int = 100) -> PipelineModel:
    """Hashed term counts, their inverse document frequencies in ``train``,
    and logistic regression as one pipeline that starts from an array of tokens."""
    return Pipeline(stages=[
        HashingTF(inputCol=tokens, outputCol="_tf", numFeatures=buckets), IDF(inputCol="_tf", outputCol="_weights"),
        LogisticRegression(featuresCol="_weights", labelCol=label, regParam=reg, maxIter=iters)]).fit(train)


def score(model, df: DataFrame, kind: str = "logistic") -> DataFrame:
    """Add ``score`` (probability of class 1, or the SVM margin) and
    ``predicted`` (threshold 0.5, or margin > 0)."""
    out = model.transform(df)
    if kind == "logistic":
        s = vector_to_array("probability")[1]
        pred = (s > 0.5)
    else:
        s = vector_to_array("rawPrediction")[1]
        pred = (s > 0)
    return out.withColumn("score", s).withColumn("predicted", pred.cast("int"))


def auc(scored: DataFrame, label: str = "label", score_col: str = "score") -> float | None:
    """Area under the ROC curve of ``score_col`` (None when a class is missing)."""
    counts = scored.agg(F.sum(F.col(label)).alias("p"), F.count(F.lit(1)).alias("n")).first()
    if not counts["n"] or counts["p"] in (0, counts["n"]):
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label,
                                       metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(scored.select(F.col(score_col).cast("double"), F.col(label).cast("double"))))


def split_quality(scored: DataFrame, split: str = "split", label: str = "label") -> DataFrame:
    """Per split: rows, positives, accuracy and score AUC."""
    spark = scored.sparkSession
    base = scored.groupBy(split).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(label).cast("long")).alias("spam"),
        F.avg((F.col("predicted") == F.col(label).cast("int")).cast("double")).alias("accuracy"))
    names = [r[0] for r in base.select(split).collect()]
    aucs = [(n, auc(scored.filter(F.col(split) == n), label)) for n in names]
    auc_df = spark.createDataFrame(aucs, f"{split} string, auc double")
    return base.join(auc_df, split)


def confusion(scored: DataFrame, label: str = "label") -> DataFrame:
    """Counts for all four (actual, predicted) pairs, zeros included."""
    spark = scored.sparkSession
    cells = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    counts = scored.groupBy(F.col(label).cast("int").alias("actual"), "predicted").agg(
        F.count(F.lit(1)).alias("rows"))
    return (cells.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def hard_metrics(scored: DataFrame, label: str = "label") -> DataFrame:
    """Accuracy, overall precision (equal to accuracy when both classes are
    counted), and the hard-label AUC ``(TPR + TNR) / 2``."""
    y = F.col(label).cast("int")
    p = F.col("predicted")
    tp = F.sum(((y == 1) & (p == 1)).cast("long"))
    tn = F.sum(((y == 0) & (p == 0)).cast("long"))
    pos = F.sum((y == 1).cast("long"))
    neg = F.sum((y == 0).cast("long"))
    n = F.count(F.lit(1))
    acc = F.try_divide(tp + tn, n)
    return scored.agg(
        n.alias("rows"), acc.alias("accuracy"), acc.alias("precision"),
        ((F.try_divide(tp, pos) + F.try_divide(tn, neg)) / 2).alias("label_auc"))
