"""Jobs on labelled text messages (``label<TAB>text`` lines): parsing,
tokens, hashed term counts, TF-IDF, stratified splits, the singular
spectrum of the TF-IDF matrix and spam classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import text as T
from kestrel.models import classify as C
from kestrel.models import features as FE
from kestrel.models import spectrum as SP
from kestrel.operators.lexicon import lemma_usage, lemmas_in_order
from kestrel.session import scratch_folder, state_folder
from kestrel.sources import fs
from kestrel.sources.tables import read_table, table_signature

SEED = 42
TEST_PERCENT = 20
SPECTRUM_SIZE = 100


def parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(msg_id, label, y, text)`` for every messages row."""
    return parse_messages(read_table(spark, data_dir, "messages"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """``(msg_id, label, y, text)`` of messages rows, read as a table or a stream."""
    label = T.parse_label(F.col("line"))
    return messages.select("msg_id", label.alias("label"), T.binary_label(label).alias("y"),
                           T.parse_text(F.col("line")).alias("text"))


def _clean(spark, data_dir):
    return parsed_messages(spark, data_dir).select(
        "msg_id", "y", T.clean_tokens(T.tokenize(F.col("text"))).alias("tokens"))


def message_labels_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, binary class (ham 0, anything else 1) and text of each line."""
    return parsed_messages(spark, data_dir)


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and punctuation tokens of each message, in order."""
    return parsed_messages(spark, data_dir).select("msg_id", T.tokenize(F.col("text")).alias("tokens"))


def message_clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of two or more characters, all letters or digits."""
    return _clean(spark, data_dir).select("msg_id", "tokens")


def message_lemma_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lemma's use in ham and spam. The messages' lemmas, without stop
    words and in text order, are first written to a table of their own, which
    a classifier can start from."""
    tokens = parsed_messages(spark, data_dir).select("msg_id", "y", T.tokenize(F.col("text")).alias("tokens"))
    folder = scratch_folder(spark, "message_lemmas")
    lemmas = lemmas_in_order(tokens, "msg_id", "tokens", read_table(spark, data_dir, "lemma_lexicon"),
                             read_table(spark, data_dir, "stop_words"))
    lemmas.write.parquet(folder)
    return lemma_usage(spark.read.schema(lemmas.schema).parquet(folder))


def message_term_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-token counts per message and hash bucket."""
    return FE.term_counts(_clean(spark, data_dir), "msg_id", "tokens")


def message_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight per message and bucket over all messages."""
    clean = _clean(spark, data_dir)
    n = clean.count()
    out = FE.tf_idf(FE.term_counts(clean, "msg_id", "tokens"), "msg_id", n)
    return out.select("msg_id", "bucket", "tf", "idf",
                      "weight")


def _split(y_col, id_col):
    return T.holdout_split(F.concat_ws(":", y_col.cast("string"), id_col.cast("string")),
                           SEED, TEST_PERCENT)


def message_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class and side of a repeatable 80/20 split within each class."""
    p = parsed_messages(spark, data_dir)
    return (p.select("y", _split(F.col("y"), F.col("msg_id")).alias("split"))
            .groupBy("y", "split").agg(F.count(F.lit(1)).alias("rows")))


def message_singular_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 singular values of the uncentred TF-IDF matrix of a 20%
    message sample (IDF over all messages), with running shares."""
    clean = _clean(spark, data_dir)
    n = clean.count()
    w = FE.tf_idf(FE.term_counts(clean, "msg_id", "tokens"), "msg_id", n)
    sample = w.filter(T.md5_bucket(F.concat(F.lit(f"{SEED}:"), F.col("msg_id").cast("string")))
                      < TEST_PERCENT)
    entries = sample.select(F.col("msg_id").alias("i"), F.col("bucket").alias("j"),
                            F.col("weight").alias("v"))
    return SP.spectrum_rows(spark, SP.singular_values(entries), SPECTRUM_SIZE)


def _features(spark, data_dir):
    """TF-IDF vectors with the IDF fitted on training rows; (None, None)
    when there are no training rows."""
    clean = _clean(spark, data_dir).withColumn("split", _split(F.col("y"), F.col("msg_id")))
    clean = clean.withColumn("label", F.col("y").cast("double"))
    if clean.filter(F.col("split") == "train").limit(1).count() == 0:
        return None, None
    feats, idf = FE.vector_tfidf(clean, "tokens", F.col("split") == "train")
    return feats, idf


LOGISTIC_REG = 0.001
LOGISTIC_ITERS = 100


def _logistic(spark, data_dir):
    """The spam model: IDF and logistic regression fitted on the training
    rows, saved under a state folder keyed by the messages table and the
    settings, and loaded from there by later jobs instead of refitted."""
    from pyspark.ml.classification import LogisticRegressionModel
    from pyspark.ml.feature import IDFModel
    state = state_folder(spark, "spam_logistic_model", table_signature(spark, data_dir, "messages"),
                         SEED, TEST_PERCENT, FE.BUCKETS, LOGISTIC_REG, LOGISTIC_ITERS)
    saved = fs.committed_attempt(spark, state)
    clean = _clean(spark, data_dir).withColumn("split", _split(F.col("y"), F.col("msg_id")))
    clean = clean.withColumn("label", F.col("y").cast("double"))
    if not saved and clean.filter(F.col("split") == "train").limit(1).count() == 0:
        return None, None, None
    if saved:
        idf = IDFModel.load(f"{saved}/idf")
        model = LogisticRegressionModel.load(f"{saved}/logistic")
        feats = idf.transform(FE.hashed_tf(clean, "tokens")).drop("_tf")
    else:
        feats, idf = FE.vector_tfidf(clean, "tokens", F.col("split") == "train")
        model = C.fit_logistic(feats.filter(F.col("split") == "train"), reg=LOGISTIC_REG, iters=LOGISTIC_ITERS)
        path = fs.new_attempt(state)
        idf.write().save(f"{path}/idf")
        model.write().save(f"{path}/logistic")
        fs.mark_complete(spark, path)
    return C.score(model, feats, "logistic"), model, idf


def spam_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit IDF and L2 logistic regression on training rows (the fitted
    models are saved for the scoring jobs), and report rows, spam, accuracy
    and AUC per split."""
    scored, _, _ = _logistic(spark, data_dir)
    if scored is None:
        return spark.createDataFrame([], QUALITY_SCHEMA)
    return C.split_quality(scored).select("split", "rows", "spam", "accuracy", "auc")


QUALITY_SCHEMA = "split string, rows bigint, spam bigint, accuracy double, auc double"


def spam_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression (L-BFGS) quality per split."""
    scored, _, _ = _logistic(spark, data_dir)
    if scored is None:
        return spark.createDataFrame([], QUALITY_SCHEMA)
    return C.split_quality(scored).select("split", "rows", "spam", "accuracy", "auc")


def spam_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM quality per split, AUC of the margin."""
    feats, _ = _features(spark, data_dir)
    if feats is None:
        return spark.createDataFrame([], QUALITY_SCHEMA)
    model = C.fit_svm(feats.filter(F.col("split") == "train"))
    scored = C.score(model, feats, "svm")
    return C.split_quality(scored).select("split", "rows", "spam", "accuracy", "auc")


def spam_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted class of the logistic model on test rows."""
    scored, _, _ = _logistic(spark, data_dir)
    if scored is None:
        scored = spark.createDataFrame([], "split string, label double, predicted int")
    return C.confusion(scored.filter(F.col("split") == "test"))


def spam_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, hard-label AUC and score AUC on test rows."""
    scored, _, _ = _logistic(spark, data_dir)
    if scored is None:
        scored = spark.createDataFrame([], "split string, label double, predicted int, score double")
    test = scored.filter(F.col("split") == "test")
    score_auc = C.auc(test)
    return C.hard_metrics(test).select(
        "rows", "accuracy", "precision", "label_auc", F.lit(score_auc).cast("double").alias("score_auc"))


PCA_COMPONENTS = 100


def spam_pca_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed TF-IDF message features (IDF from training rows), standardized
    with training statistics and reduced to the top 100 principal components
    of the training rows; one row per message with its split and scores."""
    clean = _clean(spark, data_dir).withColumn("split", _split(F.col("y"), F.col("msg_id"))).persist()
    counts = FE.term_counts(clean, "msg_id", "tokens")
    train_ids = clean.filter(F.col("split") == "train").select("msg_id")
    n_train = train_ids.count()
    idf = FE.idf_weights(counts.join(train_ids, "msg_id", "left_semi"), "msg_id", n_train)
    weights = (counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket", "left")
               .select(F.col("msg_id").alias("i"), F.col("bucket").alias("j"),
                       (F.col("count") * F.coalesce("idf", F.log(F.lit(n_train + 1.0)))).alias("v")))
    train_entries = weights.join(train_ids.withColumnRenamed("msg_id", "i"), "i", "left_semi")
    pca = SP.fit_sparse_pca(train_entries, n_train, PCA_COMPONENTS)
    clean.unpersist()
    docs = clean.select(F.col("msg_id").alias("i"), "split", "y")
    out = SP.project_sparse(spark, weights, docs, pca)
    return out.select(F.col("i").alias("msg_id"), "split", "y", "features")
