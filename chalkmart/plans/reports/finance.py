"""Finance page reports, and the scorecard that combines spending with the other three facts."""

from pyspark.sql import DataFrame

from chalkmart.functions.dates import prior_year_value
from chalkmart.functions.expressions import all_not_null, aliased_columns
from chalkmart.functions.numbers import mean, ratio, rounded_mean
from chalkmart.model.dimensions import IS_ALL_JOBS, IS_ALL_STUDENTS, IS_DISTRICT
from chalkmart.model.facts import (
    ATTENDANCE,
    ENROLLMENT,
    EXPENDITURES,
    IS_TOTAL_SPEND,
    ORG_YEAR,
    STAFFING,
)
from chalkmart.model.star import Star
from chalkmart.operators.reshape import union_by_name
from chalkmart.sources.inputs import Staging

IS_SPEND_COMPONENT = f"ind_value_type = 'Amount' AND NOT {IS_TOTAL_SPEND} AND {all_not_null('ind_cat', 'ind_value')}"


def spend_per_pupil(star: Star) -> DataFrame:
    """Return total spending per pupil by district and year, with the year-over-year change."""
    yearly_spend = (
        star.fact(EXPENDITURES, f"{IS_TOTAL_SPEND} AND ind_value IS NOT NULL")
        .groupBy(*ORG_YEAR)
        .agg(*aliased_columns(spend=rounded_mean("ind_value", "decimal(18,2)")))
    )
    return yearly_spend.selectExpr(
        "*", f"{prior_year_value('spend', 'org_code')} AS prior"
    ).selectExpr(
        "org_code AS dist_code",
        "school_year",
        "spend AS per_pupil_spend",
        "spend - prior AS spend_change",
        f"{ratio('100 * (spend - prior)', 'prior')} AS change_pct",
    )


def spend_by_category(star: Star) -> DataFrame:
    """Return each subcategory's amount and its share of the category, excluding the total row."""
    amounts = (
        star.fact(EXPENDITURES, IS_SPEND_COMPONENT)
        .groupBy(*ORG_YEAR, "ind_cat", "ind_subcat")
        .agg(*aliased_columns(amount="sum(ind_value)"))
    )
    category_amount = "sum(amount) OVER (PARTITION BY org_code, school_year, ind_cat)"
    return amounts.selectExpr(
        "org_code AS dist_code",
        "school_year",
        "ind_cat AS category",
        "ind_subcat AS subcategory",
        "amount",
        f"{ratio('amount', category_amount)} AS share",
    )


def scorecard(staging: Staging) -> DataFrame:
    """Return district-reported metrics per year, with the latest known spending as finance lags.

    The four subjects are unioned and aggregated once, and spending is forward-filled across each
    district's years, which avoids a join.
    """
    combined_df = union_by_name(
        [
            ENROLLMENT.rows(staging["enrollment"].filter(IS_DISTRICT)),
            ATTENDANCE.rows(staging["attendance"], IS_ALL_STUDENTS),
            STAFFING.rows(staging["staffing"], IS_ALL_JOBS),
            EXPENDITURES.rows(staging["expenditures"], IS_TOTAL_SPEND),
        ]
    )
    yearly_metrics = combined_df.groupBy(*ORG_YEAR).agg(
        *aliased_columns(
            total_enrolled="sum(enrolled)",
            attend_rate=mean("attend_rate"),
            fte_total=mean("fte_total"),
            spend=mean("ind_value"),
        )
    )
    window_clause = "IGNORE NULLS OVER (PARTITION BY org_code ORDER BY school_year)"
    filled_df = yearly_metrics.selectExpr(
        "* EXCEPT (spend)",
        f"last(IF(spend IS NULL, NULL, school_year)) {window_clause} AS spend_year",
        f"last(spend) {window_clause} AS per_pupil_spend",
    )
    return filled_df.filter("total_enrolled IS NOT NULL")
