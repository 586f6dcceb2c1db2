"""Forecast volatility and the probability of RED status with models trained across all series.

Both models train only on bars whose features and labels predate a cutoff date, and score bars from
that date on. Each model is saved to the lake and reloaded for scoring, and its evaluation report
is written to the lake too.
"""

import datetime

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.numbers import annualise
from tickframe.functions.signals import RED_THRESHOLD
from tickframe.operators.series import (
    VOLATILITY_BARS,
    series_window,
    series_lead,
    expanding_window,
    with_volatility,
)
from tickframe.runtime import materialize
from tickframe.schemas import BAR_KEY
from tickframe.sources.lake import Lake
from tickframe.sources.tables import Table

RED_HORIZON_BARS = 10
FEATURE_WINDOWS = (4, 9, 14, 60)
# Larger absolute daily log returns are treated as price errors and excluded from the features.
MAX_PLAUSIBLE_RETURN = 0.5
# Volatilities are clamped to this range before the log transform.
MODELLED_VOLATILITY_RANGE = (0.02, 1.5)
REGULARISATION = 1e-4
PROBABILITY_BINS = 10_000

_LEVEL_FEATURES = [*(f"level_{bars}" for bars in FEATURE_WINDOWS), "level_ever"]


def forecast_report(lake: Lake) -> Table:
    """Return the table of mean absolute errors for the latest forecast and a naive baseline."""
    ddl = "scored_rows BIGINT, model_error DOUBLE, naive_error DOUBLE"
    return lake.table("models/volatility_forecast/report", ddl)


def warning_report(lake: Lake) -> Table:
    """Return the table of ROC AUC and calibration metrics for the latest early-warning run."""
    ddl = "scored_rows BIGINT, roc_area DOUBLE, mean_probability DOUBLE, true_share DOUBLE"
    return lake.table("models/red_warning/report", ddl)


def forecast_volatility(
    bars: DataFrame, lake: Lake, cutoff: datetime.date
) -> DataFrame:
    """Forecast each bar's volatility over the next 14 bars.

    The regression is fitted in log space, so it targets the median and is robust to price errors.
    With no training data, the forecast falls back to the current volatility.
    """
    label_columns = {
        "actual_volatility": series_lead("volatility", VOLATILITY_BARS),
        "outcome_date": series_lead("trade_date", VOLATILITY_BARS),
    }
    examples = (
        _build_features(bars).withColumns(label_columns).dropna(subset="volatility")
    )
    actual = F.col("actual_volatility")
    current = F.col("volatility")
    train_df, test_df = _train_test_split(
        examples, cutoff, _log_volatility(actual), _LEVEL_FEATURES
    )
    if train_df.isEmpty():
        forecast = current
    else:
        model = LinearRegression(solver="normal", regParam=REGULARISATION).fit(train_df)
        test_df = _save_and_reload(model, lake, "volatility_forecast").transform(
            test_df
        )
        forecast = F.exp("prediction")

    forecast_report(lake).overwrite(
        test_df.agg(
            F.count(actual).alias("scored_rows"),
            F.avg(F.abs(forecast - actual)).alias("model_error"),
            F.avg(F.abs(current - actual)).alias("naive_error"),
        )
    )
    return test_df.select(
        *BAR_KEY,
        current.alias("current_volatility"),
        actual,
        forecast.alias("forecast_volatility"),
    )


def predict_red(bars: DataFrame, lake: Lake, cutoff: datetime.date) -> DataFrame:
    """For each non-RED bar, predict the probability that any of the next ten bars is RED.

    If the training data lacks either class, every bar gets the Laplace-smoothed base rate.
    """
    volatility = F.col("volatility")
    turned_red = F.col("turned_red")
    outcome_date = series_lead("trade_date", RED_HORIZON_BARS)
    horizon_window = series_window().rowsBetween(1, RED_HORIZON_BARS)
    future_red_count = F.count_if(volatility >= RED_THRESHOLD).over(horizon_window)
    label_columns = {
        "turned_red": F.when(outcome_date.isNotNull(), future_red_count > 0),
        "outcome_date": outcome_date,
    }
    examples = (
        _build_features(bars)
        .withColumns(label_columns)
        .filter(volatility < RED_THRESHOLD)
    )
    threshold_ratio = volatility / RED_THRESHOLD
    feature_columns = [*_LEVEL_FEATURES, threshold_ratio, threshold_ratio**4]
    train_df, test_df = _train_test_split(
        examples, cutoff, turned_red.cast("double"), feature_columns
    )
    train_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if positive_count in (0, train_count):
        probability = F.lit((positive_count + 1) / (train_count + 2))
    else:
        model = LogisticRegression(regParam=REGULARISATION, maxIter=30, tol=1e-4).fit(
            train_df
        )
        test_df = _save_and_reload(model, lake, "red_warning").transform(test_df)
        probability = vector_to_array("probability")[1]

    predictions = test_df.select(
        *BAR_KEY, turned_red, probability.alias("red_probability")
    )
    warning_report(lake).overwrite(_evaluate_warnings(predictions))
    return predictions


def _build_features(bars: DataFrame) -> DataFrame:
    """Compute each bar's ``volatility`` and its log realized volatility over trailing windows."""
    log_return = F.col("log_return")
    squared_return = F.when(
        F.abs(log_return) <= MAX_PLAUSIBLE_RETURN, log_return * log_return
    )
    running_totals = with_volatility(bars).select(
        *BAR_KEY,
        F.col("volatility_14d_ann").alias("volatility"),
        F.sum(F.zeroifnull(squared_return)).over(expanding_window()).alias("squares"),
        F.count(squared_return).over(expanding_window()).alias("returns"),
    )

    def rolling_sum(running_total: str, bars: int) -> Column:
        return F.col(running_total) - F.lag(running_total, bars, 0).over(
            series_window()
        )

    def log_realized_vol(sum_squares: Column, return_count: Column) -> Column:
        return _log_volatility(
            annualise(F.sqrt(F.zeroifnull(F.try_divide(sum_squares, return_count))))
        )

    features = [
        log_realized_vol(rolling_sum("squares", bars), rolling_sum("returns", bars))
        for bars in FEATURE_WINDOWS
    ]
    features.append(log_realized_vol(F.col("squares"), F.col("returns")))
    return running_totals.withColumns(dict(zip(_LEVEL_FEATURES, features))).drop(
        "squares", "returns"
    )


def _log_volatility(volatility: Column) -> Column:
    lower, upper = MODELLED_VOLATILITY_RANGE
    clamped = F.when(volatility < lower, lower).when(volatility > upper, upper)
    return F.log(clamped.otherwise(volatility))


def _train_test_split(
    examples: DataFrame,
    cutoff: datetime.date,
    label: Column,
    feature_columns: list[Column | str],
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows (label known before ``cutoff``) and test rows (on or after it)."""
    features = array_to_vector(F.array(*feature_columns))
    dataset = materialize(examples, "examples").withColumns(
        {"features": features, "label": label}
    )
    train_df = dataset.filter(
        (F.col("outcome_date") < F.lit(cutoff)) & label.isNotNull()
    )
    return train_df.select("features", "label"), dataset.filter(
        F.col("trade_date") >= F.lit(cutoff)
    )


def _save_and_reload(model: Model, lake: Lake, name: str) -> Model:
    """Save the model as a new timestamped version and return the reloaded copy."""
    trained_at = datetime.datetime.now(datetime.UTC)
    path = f"{lake.root}/models/{name}/trained-{trained_at:%Y%m%dT%H%M%S%f}"
    model.save(path)
    return type(model).load(path)


def _evaluate_warnings(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and calibration from a fixed-size histogram of predicted probabilities."""
    turned_red = F.col("turned_red")
    probability = F.col("red_probability")
    histogram = (
        predictions.filter(turned_red.isNotNull())
        .groupBy(F.floor(probability * PROBABILITY_BINS).alias("step"))
        .agg(
            F.count_if(turned_red).cast("double").alias("reds"),
            F.count_if(~turned_red).cast("double").alias("others"),
            F.sum(probability).alias("expected"),
        )
    )
    negatives_below = F.sum("others").over(Window.orderBy("step")) - F.col("others") / 2
    positives = F.sum("reds")
    negatives = F.sum("others")
    return histogram.withColumn("wins", F.col("reds") * negatives_below).agg(
        F.zeroifnull(positives + negatives).cast("bigint").alias("scored_rows"),
        F.try_divide(F.sum("wins"), positives * negatives).alias("roc_area"),
        F.try_divide(F.sum("expected"), positives + negatives).alias(
            "mean_probability"
        ),
        F.try_divide(positives, positives + negatives).alias("true_share"),
    )
