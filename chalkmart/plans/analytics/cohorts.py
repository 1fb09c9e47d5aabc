"""Year-over-year cohort progression and enrollment projections."""

from pyspark.sql import DataFrame

from chalkmart.functions.dates import prior_year_value
from chalkmart.functions.expressions import array_of, aliased_columns
from chalkmart.functions.numbers import ratio
from chalkmart.model.dimensions import IS_DISTRICT
from chalkmart.model.facts import ORG_YEAR, filter_valid_org_years
from chalkmart.model.grade_totals import grade_sums
from chalkmart.model.org_years import with_latest_year
from chalkmart.sources.folders import checkpoint
from chalkmart.sources.layouts import GRADE_CODES

YEARS_AHEAD = 5
LOOKBACK_YEARS = 3


def progression(enrollment_df: DataFrame) -> DataFrame:
    """Compute the ratio of each K-G12 grade's enrollment to the grade below it a year earlier."""
    yearly_df = _grades_per_year(enrollment_df).selectExpr(
        "*", f"{prior_year_value('grades', 'org_code')} AS prior"
    )
    grades_df = yearly_df.filter("prior IS NOT NULL").selectExpr(
        *ORG_YEAR, "prior", "posexplode(grades) AS (grade, enrolled)"
    )
    cohorts_df = grades_df.filter(_is_between("grade", "K", "G12")).selectExpr(
        *ORG_YEAR,
        f"{array_of(GRADE_CODES)}[grade] AS grade_code",
        "enrolled",
        "get(prior, grade - 1) AS prior_enrolled",
    )
    valid_df = cohorts_df.filter("enrolled IS NOT NULL AND prior_enrolled > 0")
    return valid_df.selectExpr(
        "*", f"{ratio('enrolled', 'prior_enrolled')} AS progression"
    )


def projection(
    enrollment_df: DataFrame,
    years_ahead: int = YEARS_AHEAD,
    lookback_years: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Project each district's enrollment by grade using the cohort survival method.

    Grades G1 to G12 use the survival rate observed over the last `lookback_years` years. Enrollment
    is held constant for other grades and for those with insufficient history.
    """
    districts_df = _recent_years(
        enrollment_df.filter(IS_DISTRICT), lookback_years
    ).selectExpr(
        "org_code",
        "latest_year",
        "transform(history[0], pupils -> CAST(coalesce(pupils, 0) AS double)) AS start",
        f"transform(history[0], (_, grade) -> {_survival_rate(lookback_years)}) AS rates",
    )
    prior_counts = "element_at(years, -1)"
    projected_count = f"coalesce(rates[grade] * get({prior_counts}, grade - 1), pupils)"
    append_year_expr = f"array_append(years, transform({prior_counts}, (pupils, grade) -> {projected_count}))"
    projection_expr = f"aggregate(sequence(1, {years_ahead}), array(start), (years, _) -> {append_year_expr})"
    return (
        districts_df.selectExpr(
            "*", f"posexplode({projection_expr}) AS (ahead, grades)"
        )
        .filter("ahead > 0")
        .selectExpr("*", "posexplode(grades) AS (grade, projected)")
        .selectExpr(
            "org_code",
            "try_add(latest_year, ahead) AS school_year",
            f"{array_of(GRADE_CODES)}[grade] AS grade_code",
            "projected",
        )
    )


def _grades_per_year(enrollment_df: DataFrame) -> DataFrame:
    return (
        filter_valid_org_years(enrollment_df)
        .groupBy(*ORG_YEAR)
        .agg(*aliased_columns(grades=grade_sums()))
    )


def _recent_years(enrollment_df: DataFrame, lookback_years: int) -> DataFrame:
    """Build `history[years_ago][grade]` for each org with enrollment in the latest year.

    Entries with no enrollment are null.
    """
    positive_counts = (
        "transform(grades, pupils -> IF(pupils > 0, pupils, NULL)) AS grades"
    )
    yearly_df = _grades_per_year(enrollment_df).filter("array_max(grades) > 0")
    year_offsets_df = with_latest_year(
        checkpoint(yearly_df.selectExpr(*ORG_YEAR, positive_counts))
    ).selectExpr("*", "CAST(latest_year AS bigint) - school_year AS age")
    pivot_exprs = ", ".join(
        f"max(grades) FILTER (WHERE age = {lag})" for lag in range(lookback_years + 1)
    )
    return (
        year_offsets_df.filter(f"age <= {lookback_years}")
        .groupBy("org_code", "latest_year")
        .agg(*aliased_columns(history=f"array({pivot_exprs})"))
        .filter("history[0] IS NOT NULL")
    )


def _survival_rate(lookback_years: int) -> str:
    """Build SQL for the survival rate into `grade`, pooled over year pairs with both counts."""
    transitions = [
        (f"history[{lag}][grade]", f"get(history[{lag + 1}], grade - 1)")
        for lag in range(lookback_years)
    ]
    current_total = " + ".join(
        f"IF({current} + {prior} IS NULL, 0, {current})"
        for current, prior in transitions
    )
    prior_total = " + ".join(
        f"IF({current} + {prior} IS NULL, 0, {prior})" for current, prior in transitions
    )
    return f"IF({_is_between('grade', 'G1', 'G12')}, {ratio(current_total, prior_total)}, NULL)"


def _is_between(grade_index: str, min_grade: str, max_grade: str) -> str:
    return f"{grade_index} BETWEEN {GRADE_CODES.index(min_grade)} AND {GRADE_CODES.index(max_grade)}"
