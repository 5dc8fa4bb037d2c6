"""Fare models on the cleaned trips: least squares, a one-feature closed form,
tree ensembles, and the fitted feature vectors themselves.

Trips are split by a seeded hash of trip_id before anything is fitted; the
category indexes and scaling are fitted on training rows only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.functions.hashing import bound_for_fraction, hash_bucket, hash_prefix_below
from cobble.models.features import feature_pipeline, save_model
from cobble.models.metrics import regression_summary
from cobble.plans.trips import clean_trip_rows, trips
from cobble.session import run_folder

CATEGORICAL = ["pickup_location_id", "dropoff_location_id", "day_of_week"]
NUMERIC = ["passenger_count", "trip_distance", "pickup_time"]
LABEL = "total_amount"
# Split rule of the fare models: seed 1, 80% of trips train (hash prefixes below 'cccd').
SPLIT_SEED, TRAIN_BOUND = 1, bound_for_fraction(0.8)


def split_trips(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    flagged = clean.withColumn("_train", hash_prefix_below(SPLIT_SEED, "trip_id", TRAIN_BOUND))
    return flagged.filter("_train").drop("_train"), flagged.filter(~F.col("_train")).drop("_train")


def _prepared(spark, base):
    clean = clean_trip_rows(trips(spark, base))
    for c in NUMERIC:
        clean = clean.withColumn(c, F.col(c).cast("double"))
    return split_trips(clean)


def _two_split_report(model, train, test) -> DataFrame:
    parts = []
    for name, rows in (("train", train), ("test", test)):
        s = regression_summary(model.transform(rows), LABEL, "prediction")
        parts.append(s.select(F.lit(name).alias("split"), "rows", "rmse", "r2"))
    report = parts[0].unionByName(parts[1])
    return report.sparkSession.createDataFrame(report.collect(), report.schema)


def fare_regression(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Least squares with intercept on one-hot zones and weekday and scaled
    passengers, distance and hour; RMSE and R squared on both splits."""
    train, test = _prepared(spark, base)
    train = train.persist()
    features = feature_pipeline(CATEGORICAL, NUMERIC)
    lr = LinearRegression(featuresCol="features", labelCol=LABEL, regParam=0.0)
    model = Pipeline(stages=[*features.getStages(), lr]).fit(train)
    save_model(model, model_path or run_folder(spark, "fare_regression"))
    out = _two_split_report(model, train, test)
    train.unpersist()
    return out


def fare_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The fitted feature vector of every test trip, as an array of doubles."""
    train, test = _prepared(spark, base)
    train = train.persist()
    model = feature_pipeline(CATEGORICAL, NUMERIC).fit(train)
    train.unpersist()
    return model.transform(test).select("trip_id", vector_to_array("features").alias("features"))


def fit_fare_ensemble(train: DataFrame, kind: str = "forest"):
    """Fit the fare features and a tree model (depth 5, seed 42): ``forest``
    (20 trees), ``boosted`` (20 rounds) or a single regression ``tree``.

    A forest or a tree predicts averages of training labels, so its
    predictions stay in the training label range; boosted trees add
    corrections, so theirs are clamped to that range.
    """
    clamp = []
    if kind == "tree":
        est = DecisionTreeRegressor(featuresCol="features", labelCol=LABEL, maxDepth=5, seed=42)
    elif kind == "forest":
        est = RandomForestRegressor(featuresCol="features", labelCol=LABEL, numTrees=20, maxDepth=5, seed=42)
    elif kind == "boosted":
        est = GBTRegressor(featuresCol="features", labelCol=LABEL, predictionCol="unclamped", maxIter=20, maxDepth=5, seed=42)
        low, high = train.agg(F.min(LABEL), F.max(LABEL)).first()
        clamp = [SQLTransformer(statement=f"SELECT *, greatest({low!r}D, least({high!r}D, unclamped)) AS prediction FROM __THIS__")]
    else:
        raise ValueError(f"unknown ensemble kind {kind!r}")
    return Pipeline(stages=[*feature_pipeline(CATEGORICAL, NUMERIC).getStages(), est, *clamp]).fit(train)


def fare_ensemble_regression(spark: SparkSession, base: str, kind: str = "forest") -> DataFrame:
    """Tree-ensemble regression (``forest`` or ``boosted``, 20 trees, depth 5,
    seed 42) on the fare features; RMSE and R squared on both splits."""
    train, test = _prepared(spark, base)
    train = train.persist()
    model = fit_fare_ensemble(train, kind)
    out = _two_split_report(model, train, test)
    train.unpersist()
    return out


def fare_simple_regression(spark: SparkSession, base: str) -> DataFrame:
    """Closed-form least squares of total amount on distance over all cleaned
    trips, from one pass of population moments: slope, intercept, R squared
    and RMSE (all NULL when n < 2 or distance is constant; R squared also when
    the amount is)."""
    clean = clean_trip_rows(trips(spark, base))
    x, y = F.col("trip_distance"), F.col(LABEL)
    m = clean.agg(F.count("*").alias("n"), F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"),
                  F.var_pop(y).alias("vy"), F.avg(x).alias("mx"), F.avg(y).alias("my"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.col("cxy") / F.col("vx")
    sse = F.greatest(F.col("n") * (F.col("vy") - F.col("cxy") * F.col("cxy") / F.col("vx")), F.lit(0.0))
    r2 = F.lit(1.0) - F.try_divide(sse, F.col("n") * F.col("vy"))
    return m.select("n", F.when(ok, slope).alias("slope"),
                    F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
                    F.when(ok, r2).alias("r2"), F.when(ok, F.sqrt(sse / F.col("n"))).alias("rmse"))


FARE_SIMPLE_REGRESSION_SQL = """
WITH c AS (SELECT DISTINCT ON (trip_id) trip_distance AS x, total_amount AS y FROM trips
           WHERE total_amount > 0 AND total_amount < 5000 AND trip_distance > 0 AND trip_distance < 500
             AND passenger_count < 4 AND tpep_pickup_datetime >= TIMESTAMP '2021-01-01'
             AND tpep_pickup_datetime < TIMESTAMP '2021-08-01'),
f AS (SELECT count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, var_pop(x) AS vx FROM c)
SELECT n, CASE WHEN n >= 2 AND vx > 0 THEN slope END AS slope, CASE WHEN n >= 2 AND vx > 0 THEN intercept END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 THEN 1 - (SELECT sum((y - intercept - slope * x) ^ 2) FROM c) /
                                          (SELECT sum((y - (SELECT avg(y) FROM c)) ^ 2) FROM c) END AS r2,
       CASE WHEN n >= 2 AND vx > 0 THEN sqrt((SELECT sum((y - intercept - slope * x) ^ 2) FROM c) / n) END AS rmse
FROM f
"""


# Candidate (regularization, elastic-net mix) pairs for the tuned fare model.
FARE_GRID = ((0.0, 0.0), (0.1, 0.0), (0.1, 0.5), (1.0, 0.5))


def fare_tuned_regression(spark: SparkSession, base: str, grid_points: tuple = FARE_GRID,
                          folds: int = 3) -> DataFrame:
    """Cross-validated choice of the regularization of the fare regression.

    Training trips get a fold from a seeded hash of trip_id, so folds do not
    depend on layout; every fold fits indexes and scaling once on its own
    training part, and the models of all grid points share them. One row per grid point: its mean RMSE
    over the folds and whether it was chosen; the chosen point also carries
    the RMSE of the model refitted on all training trips, on the test trips.
    """
    train, test = _prepared(spark, base)
    train = train.withColumn("fold", hash_bucket(7, "trip_id", folds)).persist()
    evaluator = RegressionEvaluator(labelCol=LABEL, predictionCol="prediction", metricName="rmse")

    def errors(fitting: DataFrame, scoring: DataFrame, points) -> list[float]:
        """RMSE on ``scoring`` of each grid point's model; the features are fitted once for all."""
        features = feature_pipeline(CATEGORICAL, NUMERIC).fit(fitting)
        a, b = (features.transform(rows).select("features", LABEL).persist() for rows in (fitting, scoring))
        found = []
        for reg, mix in points:
            lr = LinearRegression(featuresCol="features", labelCol=LABEL, regParam=float(reg), elasticNetParam=float(mix))
            found.append(evaluator.evaluate(lr.fit(a).transform(b)))
        a.unpersist()
        b.unpersist()
        return found

    by_fold = [errors(train.filter(F.col("fold") != f), train.filter(F.col("fold") == f), grid_points) for f in range(folds)]
    means = [sum(e) / folds for e in zip(*by_fold)]
    best = means.index(min(means))
    test_rmse = errors(train, test, [grid_points[best]])[0]
    rows = [(float(reg), float(mix), means[i], i == best, test_rmse if i == best else None)
            for i, (reg, mix) in enumerate(grid_points)]
    train.unpersist()
    return spark.createDataFrame(rows, "reg_param double, elastic_net double, cv_rmse double, best boolean, "
                                       "test_rmse double")
