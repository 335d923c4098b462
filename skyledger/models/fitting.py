"""Shared model utilities: date-based splits, MLlib fitting and baseline comparison.

A model is trained on all dates before the test period. It is selected only if a second fit, with
the latest training dates held out for validation, outperforms the baseline on those dates.
"""

import datetime
import logging
from collections.abc import Callable, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

TEST_DAYS = 5
VALIDATION_DAYS = 2
# A small ridge penalty keeps the solution unique when features are constant or collinear.
_RIDGE_REG_PARAM = 1e-4
# Each logistic regression iteration scans all examples, so stop once the improvement is below this.
_LOGISTIC_TOLERANCE = 1e-4
LOGISTIC_MAX_ITER = 100

# Maps a prediction column to its per-row loss.
LossFunction = Callable[[Column], Column]


class DateSplit(NamedTuple):
    """Date predicates for the training (``trial``), validation and test sets; exactly one holds."""

    trial: Column
    validation: Column
    test: Column


def split_by_date(
    date: Column, dates_df: DataFrame, test_days: int = TEST_DAYS
) -> DateSplit:
    """Build a split that holds out the latest distinct ``ingested_date`` values in ``dates_df``."""
    distinct_dates = (
        dates_df.select("ingested_date").distinct().orderBy(F.desc("ingested_date"))
    )
    latest_dates = [
        row.ingested_date for row in distinct_dates.take(test_days + VALIDATION_DAYS)
    ]
    is_test = date >= min(latest_dates[:test_days], default=datetime.date.max)
    is_held_out = date >= min(latest_dates, default=datetime.date.max)
    return DateSplit(~is_held_out, is_held_out & ~is_test, is_test)


def fit_linear(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    intercept: bool = True,
) -> Column:
    """Fit a linear regression and return its prediction expression, or 0 if ``train_df`` is empty.

    Null features are filled with 0, so features should be centred on their typical value.
    """
    if train_df.isEmpty():
        return F.lit(0.0)
    estimator = LinearRegression(
        solver="normal", regParam=_RIDGE_REG_PARAM, fitIntercept=intercept
    )
    return _linear_score(
        estimator.fit(_assemble_training_data(train_df, features, label)), features
    )


def fit_logistic(
    train_df: DataFrame, features: Sequence[Column], label: Column, max_iter: int
) -> Column:
    """Fit a logistic regression on a boolean label and return its probability expression.

    Returns 0.5 if ``train_df`` is empty. Null features are handled as in :func:`fit_linear`.
    """
    if train_df.isEmpty():
        return F.lit(0.5)
    estimator = LogisticRegression(
        regParam=_RIDGE_REG_PARAM, maxIter=max_iter, tol=_LOGISTIC_TOLERANCE
    )
    model = estimator.fit(_assemble_training_data(train_df, features, label))
    if model.summary.totalIterations >= max_iter:
        log.warning("the logistic fit had not converged after %d steps", max_iter)
    return 1 / (1 + F.exp(-_linear_score(model, features)))


def fit_and_select_model(
    metric_name: str,
    fit: Callable[[DataFrame], Column],
    baseline: Column,
    examples: DataFrame,
    split: DateSplit,
    loss: LossFunction,
) -> Column:
    """Fit a model on all non-test examples, falling back to the baseline if it validates no better.

    If the history is too short for a separate validation fit, the model's training loss is used
    instead. The mean test losses of both the model and the baseline are always logged.
    """
    train_df, validation_df, test_df = map(examples.where, split)
    model = fit(examples.filter(~split.test))
    test_metrics = test_df.agg(
        F.count(F.lit(1)), F.avg(loss(model)), F.avg(loss(baseline))
    ).first()
    log.info("%s on %d test rows: model %s, baseline %s", metric_name, *test_metrics)

    validation_model = model if train_df.isEmpty() else fit(train_df)
    eval_df = train_df if validation_df.isEmpty() else validation_df
    (loss_reduction,) = eval_df.agg(
        F.avg(loss(baseline) - loss(validation_model))
    ).first()
    if loss_reduction is not None and loss_reduction > 0:
        return model
    log.warning(
        "the fitted model has not proved better than its baseline, which is used instead"
    )
    return baseline


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]`` so that outliers cannot skew a fit. Nulls are preserved."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _assemble_training_data(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(F.array(*map(_fill_null_with_zero, features)))
    return df.select(vector.alias("features"), label.cast("double").alias("label"))


def _linear_score(model, features: Sequence[Column]) -> Column:
    weights = map(float, model.coefficients)
    terms = [
        weight * _fill_null_with_zero(feature)
        for weight, feature in zip(weights, features, strict=True)
    ]
    return reduce(add, terms, F.lit(model.intercept))


def _fill_null_with_zero(feature: Column) -> Column:
    return F.coalesce(feature.cast("double"), F.lit(0.0))
