"""The distance model on made-up rows with a known linear relation, judged on held-out rows."""

from pyspark.sql import functions as F

from sensorlake.plans import model
from tests.oracle import data_dir


def test_recovers_linear_relation_on_held_out_rows(spark):
    # Made-up readings: distance = 10 + 3x - 2y + z, plus rows with nulls that must be skipped.
    rows = [(i, int(10 + 3 * (i % 7) - 2 * (i % 5) + (i % 3)), float(i % 7), float(i % 5), float(i % 3)) for i in range(400)]
    rows += [(1000, None, 1.0, 1.0, 1.0), (1001, 5, None, 1.0, 1.0)]
    ml = spark.createDataFrame(rows, "sensorReadingTime long, distanceFromObject int, x float, y float, z float")
    _, report = model.train_distance_model(ml)
    r = report.first()
    assert r.train_rows + r.test_rows == 400
    assert r.r2 > 0.999 and r.rmse < 0.01 < r.baseline_rmse
    assert [round(c, 6) for c in r.coefficients] == [3.0, -2.0, 1.0]


def test_split_is_deterministic(spark):
    ml = spark.read.parquet(f"{data_dir('sf0.001')}/steptrainer_landing.parquet").select(
        "sensorReadingTime", "distanceFromObject", F.lit(1.0).alias("x"), F.lit(2.0).alias("y"), F.lit(3.0).alias("z")
    )
    a, b = model.split_rows(ml)
    a2, _ = model.split_rows(ml)
    assert a.exceptAll(a2).count() == 0 and a.count() + b.count() == ml.dropna(subset=["distanceFromObject"]).count()


def test_runs_on_the_lake(spark):
    report = model.distance_model_training(spark, data_dir("sf0.01"))
    r = report.first()
    assert r.train_rows > 0 and r.test_rows > 0 and r.rmse is not None
