"""Quantiles and outlier detection for school attendance rates.

A rate from 0 to 100 has at most 10,001 distinct values, so exact quantiles can be computed from
small histograms.
"""

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import aliased_columns
from chalkmart.functions.numbers import is_percentage
from chalkmart.model.dimensions import IS_SCHOOL
from chalkmart.model.facts import ATTENDANCE
from chalkmart.operators.lookup import Lookup
from chalkmart.operators.order_statistics import histogram, with_quantiles
from chalkmart.sources.folders import checkpoint

OUTLIER_DEVIATIONS = 6

_PEER_KEYS = ("school_year", "attend_period", "student_group")
_QUANTILES = {"p10": 10, "p50": 50, "p90": 90}


def rate_quantiles(attendance_df: DataFrame) -> DataFrame:
    """Compute the count, p10, p50 and p90 of school rates per year and student group."""
    group_keys = ("school_year", "student_group")
    histogram_df = histogram(_school_rates(attendance_df), group_keys, "attend_rate")
    quantile_aggs = {name: f"min({name})" for name in _QUANTILES}
    return (
        with_quantiles(histogram_df, group_keys, "attend_rate", **_QUANTILES)
        .groupBy(*group_keys)
        .agg(*aliased_columns(n="sum(frequency)", **quantile_aggs))
    )


def rate_outliers(
    attendance_df: DataFrame, threshold: int = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Find school rates more than `threshold` median absolute deviations from their peer median."""
    rates_df = _school_rates(attendance_df)
    histogram_df = histogram(rates_df, _PEER_KEYS, "attend_rate")
    abs_deviation = "CAST(abs(attend_rate - median_rate) AS decimal(5,2))"
    median_df = with_quantiles(histogram_df, _PEER_KEYS, "attend_rate", median_rate=50)
    mad_df = with_quantiles(median_df, _PEER_KEYS, abs_deviation, median_deviation=50)
    peer_stats_df = mad_df.selectExpr(
        *_PEER_KEYS, "median_rate", "median_deviation"
    ).distinct()
    return (
        Lookup(
            checkpoint(peer_stats_df.filter("median_deviation > 0")),
            _PEER_KEYS,
            null_matches=True,
        )
        .join(rates_df)
        .filter(f"abs(attend_rate - median_rate) > {threshold} * median_deviation")
        .selectExpr(
            "org_code", *_PEER_KEYS, "attend_rate", "median_rate", "median_deviation"
        )
    )


def _school_rates(attendance_df: DataFrame) -> DataFrame:
    return ATTENDANCE.rows(
        attendance_df.filter(IS_SCHOOL), is_percentage("attend_rate")
    )
