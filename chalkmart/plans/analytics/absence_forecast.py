"""Forecast each org's chronic absence rate one year ahead.

An annual rate is part signal and part noise, so the forecast shrinks the prior year's rate towards
the org's own history and the mean of all orgs. The shrinkage weights are fitted by ridge regression
on all years except the latest, which is held out as the test set.

Rates are centered on their yearly mean, so the model does not learn a spurious trend from a year
that affected all orgs.
"""

import logging
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from chalkmart.functions.dates import prior_year_value
from chalkmart.functions.expressions import literal, aliased_columns
from chalkmart.functions.numbers import is_percentage, mean
from chalkmart.model.dimensions import IS_ALL_STUDENTS
from chalkmart.model.facts import ATTENDANCE, ORG_YEAR
from chalkmart.model.org_years import with_latest_year
from chalkmart.model.star import Star
from chalkmart.operators.lookup import Lookup
from chalkmart.sources.folders import checkpoint
from chalkmart.sources.warehouse import Draft

FORECAST = "report.absence_forecast"
FORECAST_ERROR = "report.absence_forecast_error"

# In squared percentage points; roughly the contribution of a few dozen orgs to the sums of squares.
RIDGE_PENALTY = 500.0

_WEIGHT_DECIMALS = 6

_log = logging.getLogger(__name__)


class ShrinkageWeights(NamedTuple):
    """Fractions by which the prior year's centered rate is shrunk towards each target."""

    to_year_before: float
    to_own_mean: float
    to_all_orgs: float


# Ridge prior, which dominates the fit when there is little or no training data.
PRIOR_WEIGHTS = ShrinkageWeights(to_year_before=0.0, to_own_mean=0.2, to_all_orgs=0.02)


def forecast(star: Star) -> DataFrame:
    """Return the prior, actual and predicted rates for orgs that reported the last two years."""
    examples_df = _build_examples(star)
    weights = _fit_weights(examples_df.filter("school_year < latest_year"))
    change_expr = " + ".join(
        f"{literal(weight)} * {name}" for name, weight in weights._asdict().items()
    )
    return examples_df.filter("school_year = latest_year").selectExpr(
        *ORG_YEAR,
        "prior_rate",
        "rate AS actual_rate",
        f"least(greatest(prior_rate + {change_expr}, 0D), 100D) AS predicted_rate",
    )


def forecast_error(forecast_df: DataFrame) -> DataFrame:
    """Compute the RMSE of the forecast and of a naive baseline that repeats the prior rate."""
    return forecast_df.groupBy("school_year").agg(
        *aliased_columns(
            orgs="count(*)",
            forecast_rmse="sqrt(avg(power(predicted_rate - actual_rate, 2)))",
            repeat_rmse="sqrt(avg(power(prior_rate - actual_rate, 2)))",
        )
    )


def write_forecast(draft: Draft, star: Star) -> DataFrame:
    """Write the forecast and its error metrics, and return the forecast."""
    forecast_df = draft.replace(FORECAST, forecast(star))
    for metrics in draft.replace(FORECAST_ERROR, forecast_error(forecast_df)).take(1):
        _log.info(
            "year %d, %d orgs: error %.3f, against %.3f for repeating last year",
            *metrics,
        )
    return forecast_df


def _build_examples(star: Star) -> DataFrame:
    """Build one example per org-year with a prior-year rate. Features use only earlier years."""
    rates_df = checkpoint(
        star.fact(
            ATTENDANCE, f"{IS_ALL_STUDENTS} AND {is_percentage('pct_chronic_abs_10')}"
        )
        .groupBy(*ORG_YEAR)
        .agg(*aliased_columns(rate=mean("pct_chronic_abs_10")))
    )
    yearly_means_df = checkpoint(
        rates_df.groupBy("school_year").agg(
            *aliased_columns(level=mean("CAST(rate AS decimal(8,5))"))
        )
    )
    centered_df = (
        Lookup(yearly_means_df, ("school_year",))
        .join(rates_df)
        .selectExpr("*", "rate - level AS standing")
    )
    window_spec = "PARTITION BY org_code ORDER BY school_year"
    prior_centered_rate = f"lag(standing) OVER ({window_spec})"
    historical_mean = f"avg(standing) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    examples_df = centered_df.selectExpr(
        *ORG_YEAR,
        "rate",
        f"{prior_year_value('rate', 'org_code')} AS prior_rate",
        f"coalesce(lag(standing, 2) OVER ({window_spec}) - {prior_centered_rate}, 0) AS to_year_before",
        f"{historical_mean} - {prior_centered_rate} AS to_own_mean",
        f"-{prior_centered_rate} AS to_all_orgs",
        f"standing - {prior_centered_rate} AS change",
    )
    return with_latest_year(
        examples_df.filter("prior_rate IS NOT NULL"), among=yearly_means_df
    )


def _fit_weights(train_df: DataFrame) -> ShrinkageWeights:
    """Aggregate the normal equations in Spark, then solve for the three weights on the driver."""
    features = ShrinkageWeights._fields
    product_exprs = (
        f"coalesce(sum({a} * {b}), 0)" for a in features for b in (*features, "change")
    )
    sums = np.reshape(
        tuple(train_df.selectExpr(*product_exprs).collect()[0]), (len(features), -1)
    )
    weights = np.linalg.solve(
        sums[:, :-1] + RIDGE_PENALTY * np.eye(len(features)),
        sums[:, -1] + RIDGE_PENALTY * np.array(PRIOR_WEIGHTS),
    )
    return ShrinkageWeights(*weights.round(_WEIGHT_DECIMALS).tolist())
