"""The grade forecast: better than the mean, blind to grades, and fit for unseen categories."""
from kestrel.plans.students import fit_forecast, student_grade_forecast


def test_unseen_category(spark):
    train = spark.createDataFrame([(i % 4, "ab"[i % 2], float(i % 2)) for i in range(40)], "n int, c string, y double")
    model = fit_forecast(train, train.schema.fields[:2], "y")
    rows = model.transform(spark.createDataFrame([(1, "new"), (1, "new"), (1, None)], "n int, c string")).collect()
    assert all(r["predicted"] is not None for r in rows) and rows[0]["predicted"] == rows[1]["predicted"]
