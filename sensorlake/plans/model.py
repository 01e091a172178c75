"""Training the model the machine-learning table is curated for.

A linear regression predicts the step trainer's ``distanceFromObject`` from
the accelerometer's ``x``, ``y`` and ``z`` at the same millisecond. Rows are
split into training and held-out rows by a hash of the row, so the split is
the same on every run and every recomputation. The normal-equation solver
needs one distributed pass over the rows (a tree aggregate of a 4x4 matrix),
so training scales with the table without iterating over it.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.sampling import sample_join
from sensorlake.plans import zones
from sensorlake.session import checkpoint_dir

FEATURES = ("x", "y", "z")
LABEL = "distanceFromObject"


def split_rows(ml: DataFrame, held_out_percent: int = 20) -> tuple[DataFrame, DataFrame]:
    """Complete rows (label and features non-null), split by a hash of the reading time.

    All rows of one reading fall on one side, so held-out rows are new to the model.
    """
    complete = ml.where(F.col(LABEL).isNotNull()).dropna(subset=list(FEATURES))
    bucket = F.pmod(F.xxhash64("sensorReadingTime"), F.lit(100))
    tagged = complete.withColumn("__bucket", bucket)
    train = tagged.where(F.col("__bucket") >= held_out_percent).drop("__bucket")
    test = tagged.where(F.col("__bucket") < held_out_percent).drop("__bucket")
    return train, test


def fit_distance_model(train: DataFrame) -> LinearRegressionModel:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    data = assembler.transform(train.select(F.col(LABEL).cast("double").alias("label"), *FEATURES))
    return LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=0.0).fit(data)


def evaluate(model: LinearRegressionModel, rows: DataFrame, baseline: float | None) -> DataFrame:
    """One row of held-out error: RMSE, MAE and R^2, with the RMSE of predicting the training mean."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    scored = model.transform(assembler.transform(rows.select(F.col(LABEL).cast("double").alias("label"), *FEATURES)))
    err = F.col("prediction") - F.col("label")
    base = F.lit(baseline) if baseline is not None else F.lit(None).cast("double")
    y = F.col("label")
    sums = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sum(err * err).alias("sse"),
        F.sum(F.abs(err)).alias("sae"),
        F.sum((y - base) * (y - base)).alias("sbe"),
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
    )
    n = F.col("test_rows")
    total = F.col("syy") - F.col("sy") * F.col("sy") / n
    return sums.select(
        "test_rows",
        F.sqrt(F.col("sse") / n).alias("rmse"),
        (F.col("sae") / n).alias("mae"),
        F.when(total > 0, F.lit(1.0) - F.col("sse") / total).alias("r2"),
        F.sqrt(F.col("sbe") / n).alias("baseline_rmse"),
    )


def train_distance_model(ml: DataFrame) -> tuple[LinearRegressionModel, DataFrame]:
    """Fit on the training rows; report held-out accuracy and the fitted coefficients."""
    train, test = split_rows(ml)
    model = fit_distance_model(train)
    summary = model.summary
    train_mean = train.agg(F.avg(F.col(LABEL).cast("double"))).first()[0]
    held = evaluate(model, test, train_mean)
    report = held.select(
        F.lit("linear_regression").alias("model"),
        F.lit(",".join(FEATURES)).alias("features"),
        F.lit(int(summary.numInstances)).cast("long").alias("train_rows"),
        "test_rows",
        "rmse",
        "mae",
        "r2",
        "baseline_rmse",
        F.lit(float(model.intercept)).alias("intercept"),
        F.array(*[F.lit(float(c)) for c in model.coefficients]).alias("coefficients"),
    )
    return model, report


def distance_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train the distance model on the machine-learning table built from ``folder``.

    The table is stored once; the fit, its mean and the evaluation all read it.
    """
    checkpoint_dir(spark)
    ml = zones.machinelearning_curated_query(spark, folder).checkpoint()
    _, report = train_distance_model(ml)
    return report


def machinelearning_uniform_sample(spark: SparkSession, folder: str, sample_size: int = 10_000, seed: int | None = None) -> DataFrame:
    """Rows of the machine-learning table for model trials, drawn with replacement without building the table."""
    z = zones.Zones.from_folder(spark, folder)
    checkpoint_dir(spark)
    phones = z.accelerometer_trusted.select("timeStamp", "x", "y", "z")
    return sample_join(z.steptrainer_trusted, "sensorReadingTime", phones, "timeStamp", sample_size, seed)
