"""Statistical models that predict forward returns and price direction from RSI and MACD."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.grids import rows_literal
from ebbline.functions.numeric import TOLERANCE
from ebbline.operators.series import BY_TICKER
from ebbline.operators.studies import forward_return

# Classifier features. They are centered, independent of the price level and bounded, so that
# outliers around a bad price cannot dominate the fit. They are saved as part of the model.
_DIRECTION_FEATURES = {
    "rsi_level": "(rsi - 50) / 50",
    "hist_level": "tanh(50 * macd_hist / close)",
    "hist_slope": "tanh(100 * hist_delta / close)",
}
_REG_PARAM = 1e-3

# Two features are treated as collinear if 1 - R^2 between them is below this threshold.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_return_regression(history: DataFrame, min_observations: int = 30) -> DataFrame:
    """Fit an OLS regression of the next return on rsi/100 and macd_hist/close per `industry`.

    The moments are computed in one aggregation, and the normal equations are solved in closed form.
    Coefficients are null if there are too few observations or the solution is not unique.
    """
    # r and h are the features and y is the target return. Two-letter names are their covariances.
    moments = (
        history.withColumn("y", forward_return(1))
        .filter(F.col("y").isNotNull() & F.col("rsi").isNotNull())
        .withColumns(
            {"r": F.col("rsi") / 100, "h": F.col("macd_hist") / F.col("close")}
        )
        .groupBy("industry")
        .agg(
            F.count("*").alias("observations"),
            (F.min("y") < F.max("y")).alias("returns_vary"),
            *(F.avg(name).alias(name) for name in "rhy"),
            *(
                F.covar_pop(*pair).alias(pair)
                for pair in ("rr", "rh", "hh", "ry", "hy", "yy")
            ),
        )
    )
    rr, rh, hh, ry, hy, yy = map(F.col, ("rr", "rh", "hh", "ry", "hy", "yy"))
    determinant = rr * hh - rh * rh
    is_full_rank = (F.least(rr, hh) > _COLLINEARITY_TOLERANCE**2) & (
        determinant > _COLLINEARITY_TOLERANCE * rr * hh
    )
    divisor = F.when(
        is_full_rank & (F.col("observations") >= min_observations), determinant
    )
    rsi_weight = (ry * hh - hy * rh) / divisor
    hist_weight = (hy * rr - ry * rh) / divisor
    explained_variance = rsi_weight * ry + hist_weight * hy
    return moments.select(
        "industry",
        "observations",
        (F.col("y") - rsi_weight * F.col("r") - hist_weight * F.col("h")).alias(
            "intercept"
        ),
        rsi_weight.alias("rsi_weight"),
        hist_weight.alias("hist_weight"),
        F.when(F.col("returns_vary"), F.try_divide(explained_variance, yy)).alias(
            "r_squared"
        ),
    )


def direction_examples(history: DataFrame, horizon: int = 5) -> DataFrame:
    """Build labelled examples from bars with a non-null RSI and a positive close.

    `label` is 1 if the close is higher `horizon` bars later. `label_date` is the date on which the
    label became known.
    """
    label = (BY_TICKER.following("close", horizon) > F.col("close")).cast("int")
    return (
        history.select("ticker", "date", "close", "rsi", "macd_hist", "hist_delta")
        .withColumns(
            {"label": label, "label_date": BY_TICKER.following("date", horizon)}
        )
        .filter(F.col("rsi").isNotNull() & (F.col("close") > 0))
    )


def fit_direction_model(examples: DataFrame, before: date) -> PipelineModel:
    """Fit a logistic regression on all labelled examples with `label_date` earlier than `before`."""
    train_df = examples.filter(
        F.col("label").isNotNull() & (F.col("label_date") < before)
    )
    # One neutral example per class keeps the fit finite if the data is empty or has a single class.
    neutral_row = {"close": 1.0, "rsi": 50.0, "macd_hist": 0.0, "hist_delta": 0.0}
    prior_df = examples.sparkSession.tvf.inline(
        rows_literal({**neutral_row, "label": y} for y in (0, 1))
    )
    feature_sql = ", ".join(
        f"{formula} AS {name}" for name, formula in _DIRECTION_FEATURES.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(_DIRECTION_FEATURES), outputCol="features"),
        LogisticRegression(regParam=_REG_PARAM, family="binomial"),
    ]
    return Pipeline(stages=stages).fit(
        train_df.select(*prior_df.columns).unionByName(prior_df)
    )


def predict_direction(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each example's label and the predicted `probability` of a price increase."""
    raw_probability = vector_to_array(F.col("probability"))[1]
    probability = F.least(
        F.greatest(raw_probability, F.lit(TOLERANCE)), F.lit(1 - TOLERANCE)
    )
    predictions = model.transform(examples)
    return predictions.select(
        "ticker", "date", "label", probability.alias("probability")
    )
