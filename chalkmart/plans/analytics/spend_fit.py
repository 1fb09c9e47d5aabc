"""Linear regression of district attendance on spending."""

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import all_not_null, aliased_columns
from chalkmart.functions.numbers import is_percentage, ratio
from chalkmart.model.dimensions import IS_ALL_STUDENTS
from chalkmart.model.facts import ATTENDANCE, EXPENDITURES, IS_TOTAL_SPEND, ORG_YEAR
from chalkmart.operators.reshape import union_by_name
from chalkmart.sources.inputs import Staging


def regress_attendance_on_spend(staging: Staging) -> DataFrame:
    """Fit a yearly least-squares regression of attendance on per-pupil spend, in thousands."""
    is_valid_rate = f"{IS_ALL_STUDENTS} AND {is_percentage('attend_rate')}"
    spending_df = EXPENDITURES.rows(
        staging["expenditures"], f"{IS_TOTAL_SPEND} AND ind_value > 0"
    )
    attendance_df = ATTENDANCE.rows(staging["attendance"], is_valid_rate)
    observations_df = (
        union_by_name([spending_df, attendance_df])
        .groupBy(*ORG_YEAR)
        .agg(
            *aliased_columns(
                x=_mean_in_units("ind_value", 1000), y=_mean_in_units("attend_rate", 1)
            )
        )
        .filter(all_not_null("x", "y"))
    )
    x_varies = "min(x) < max(x)"
    y_varies = "min(y) < max(y)"
    correlation = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    return observations_df.groupBy("school_year").agg(
        *aliased_columns(
            districts="count(*)",
            slope=f"IF({x_varies}, regr_slope(y, x), NULL)",
            intercept=f"IF({x_varies}, regr_intercept(y, x), NULL)",
            correlation=f"IF({x_varies} AND {y_varies}, {correlation}, NULL)",
        )
    )


def _mean_in_units(column: str, unit: int) -> str:
    """Build SQL for the mean of `column` divided by `unit`.

    Uses a single division of whole numbers, so equal means yield identical doubles and rounding
    adds no spurious variance.
    """
    return ratio(f"sum({column}) * 100", f"count({column}) * {100 * unit}")
