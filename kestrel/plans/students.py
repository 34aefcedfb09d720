"""Jobs that learn from student records."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.text import holdout_split
from kestrel.plans.ingest import student_records

#: What is not known before the grades: the last three fields of a record.
GRADES = ["g1", "g2", "g3"]


def student_grade_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test record's final grade as forecast from background and habits,
    beside the actual one."""
    records = student_records(spark, data_dir)[0].withColumn("split", holdout_split(F.col("line_no")))
    train = records.where("split = 'train'")
    if train.isEmpty():
        return spark.createDataFrame([], "line_no bigint, g3 int, predicted double")
    known = [f for f in records.schema if f.name not in ("line_no", "split", *GRADES)]
    return fit_forecast(train, known, "g3").transform(records.where("split = 'test'")).select("line_no", "g3", "predicted")


def fit_forecast(train: DataFrame, fields: list[T.StructField], target: str, reg: float = 0.1):
    """A ridge regression of ``target`` on number and text fields. Each text is a category of its own; one that
    training has not seen adds nothing to a forecast."""
    texts = [f.name for f in fields if f.dataType == T.StringType()]
    numbers = [f.name for f in fields if f.name not in texts]
    index, one_hot = [f"_i_{c}" for c in texts], [f"_c_{c}" for c in texts]
    return Pipeline(stages=[
        StringIndexer(inputCols=texts, outputCols=index, handleInvalid="keep"),
        OneHotEncoder(inputCols=index, outputCols=one_hot, handleInvalid="keep"),
        VectorAssembler(inputCols=numbers + one_hot, outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol=target, predictionCol="predicted", regParam=reg)]).fit(train)
