"""Models that predict trip duration and the probability of a low rating.

Both are linear models over hashed features, so the coefficient vector that Spark broadcasts has a fixed
size regardless of the number of couriers, restaurants and streets. Unseen categories have no effect.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tiffin.errors import ConvergenceError
from tiffin.functions.times import timestamp_literal
from tiffin.storage.scratch import materialize

MAX_TRIP_MINUTES = 360
LOW_RATING = 3
# Coefficients per model. Increase this if the combined number of couriers, restaurants and streets approaches it.
NUM_FEATURES = 2**18
# Training stops when the relative loss improvement falls below TOLERANCE, and fails if it reaches MAX_ITERATIONS.
TOLERANCE, MAX_ITERATIONS = 1e-4, 500

DURATION_FEATURES = {
    "restaurant": "restaurant_key",
    "courier": "courier_key",
    "street": "lower(trim(address.street_name))",
    "hour_of_day": "string(hour(order_ts))",
    "item_count": "log1p(coalesce(array_size(items), 0))",
}
RATING_FEATURES = {
    "restaurant": "restaurant_key",
    "courier": "courier_key",
    "implausible_time": f"seconds NOT BETWEEN 0 AND {MAX_TRIP_MINUTES * 60}",
    "log_duration": f"if(seconds BETWEEN 0 AND {MAX_TRIP_MINUTES * 60}, 5 * ln((seconds + 900) / 3600), 0)",
}


def predict_minutes(
    trips: DataFrame,
    train_before: datetime,
    penalty: float = 4,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Train on trips ordered before ``train_before`` and predict the duration of the rest from dispatch-time features.

    Rare long delays are unpredictable, so the model is fitted on log-transformed minutes to reduce
    their influence. ``baseline_minutes`` is the mean duration of the training set.
    """
    valid_trips = trips.where(f"seconds BETWEEN 0 AND {MAX_TRIP_MINUTES * 60}")
    train_df, test_df = _train_test_split(
        valid_trips, train_before, DURATION_FEATURES, "seconds / 60 AS actual_minutes"
    )
    train_count, mean_minutes, label_stddev = train_df.selectExpr(
        "count(*)",
        "coalesce(avg(actual_minutes), 0)",
        "stddev_pop(log1p(actual_minutes))",
    ).first()
    if label_stddev:
        labelled_df = train_df.selectExpr("*", "log1p(actual_minutes) AS label")
        # Spark scales the penalty by the label's standard deviation and by the row count.
        estimator = LinearRegression(
            regParam=penalty * label_stddev / train_count,
            solver="l-bfgs",
            predictionCol="logarithm",
        )
        predictions = _fit_and_score(
            estimator, DURATION_FEATURES, num_features, labelled_df, test_df
        )
        predictions = predictions.selectExpr("*", "expm1(logarithm) AS prediction")
    else:
        predictions = test_df.selectExpr("*", f"{mean_minutes!r}D AS prediction")
    return predictions.selectExpr(
        "delivery_key",
        "actual_minutes",
        "greatest(prediction, 0) AS predicted_minutes",
        f"{mean_minutes!r}D AS baseline_minutes",
    )


def predict_low_rating(
    trips: DataFrame,
    train_before: datetime,
    penalty: float = 1,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Train on rated trips ordered before ``train_before`` and predict the low-rating probability of the rest."""
    rated_trips = trips.where("rate BETWEEN 1 AND 5")
    train_df, test_df = _train_test_split(
        rated_trips,
        train_before,
        RATING_FEATURES,
        f"rate <= {LOW_RATING} AS low_rating",
    )
    train_count, low_count = train_df.selectExpr(
        "count(*)", "count_if(low_rating)"
    ).first()
    if not 0 < low_count < train_count:
        return test_df.selectExpr(
            "delivery_key",
            "low_rating",
            f"{(low_count + 1) / (train_count + 2)!r}D AS low_probability",
        )
    labelled_df = train_df.selectExpr("*", "double(low_rating) AS label")
    predictions = _fit_and_score(
        LogisticRegression(regParam=penalty / train_count),
        RATING_FEATURES,
        num_features,
        labelled_df,
        test_df,
    )
    return predictions.select(
        "delivery_key",
        "low_rating",
        vector_to_array("probability")[1].alias("low_probability"),
    )


def _train_test_split(
    trips: DataFrame,
    train_before: datetime,
    features: Mapping[str, str],
    target_expr: str,
) -> tuple[DataFrame, DataFrame]:
    feature_exprs = [f"{expression} AS {name}" for name, expression in features.items()]
    df = trips.selectExpr(
        "delivery_key",
        target_expr,
        f"order_ts < {timestamp_literal(train_before)} AS known",
        *feature_exprs,
    )
    df = materialize(df, "trips")
    return df.where("known"), df.where("NOT known")


def _fit_and_score(
    estimator: LinearRegression | LogisticRegression,
    features: Mapping[str, str],
    num_features: int,
    train_df: DataFrame,
    test_df: DataFrame,
) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=num_features
    )
    estimator.setParams(standardization=False, tol=TOLERANCE, maxIter=MAX_ITERATIONS)
    model = estimator.fit(hasher.transform(train_df))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"{type(estimator).__name__} did not converge in {MAX_ITERATIONS} iterations"
        )
    return model.transform(hasher.transform(test_df))
