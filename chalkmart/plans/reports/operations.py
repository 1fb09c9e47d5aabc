"""Operations page reports: enrollment, attendance and staffing.

District metrics are always aggregated from school rows. The district's own rollup row is excluded,
and schools without a district are grouped together as one district.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkmart.functions.dates import prior_year_value
from chalkmart.functions.expressions import aliased_columns
from chalkmart.functions.numbers import is_percentage, ratio, rounded_mean
from chalkmart.model.dimensions import (
    GRADE_ORDER,
    IS_ALL_JOBS,
    IS_ALL_STUDENTS,
    IS_SCHOOL,
    JOBCLASS,
    STUDENT_GROUP,
)
from chalkmart.model.facts import ATTENDANCE, ENROLLMENT, ORG_YEAR, STAFFING
from chalkmart.model.org_years import (
    enrollment_totals,
    operations_figures,
    filter_to_schools,
    sums_per_school,
    with_latest_year,
)
from chalkmart.model.star import Star
from chalkmart.operators.order_statistics import with_rank

DISTRICT_YEAR = ("dist_code", "school_year")
TOP_SCHOOLS = 10

_RATES = ("attend_rate", "pct_chronic_abs_10")
# Scale the sums to integer hundredths. Re-aggregating decimal sums would shuffle much wider values.
_RATE_PARTIAL_AGGS = {
    **{f"{rate}_sum": f"CAST(sum({rate}) * 100 AS bigint)" for rate in _RATES},
    **{f"{rate}_count": f"count({rate})" for rate in _RATES},
}


def enrollment_headline(star: Star) -> DataFrame:
    """Return latest-year school and pupil counts per district, with prior-year enrollment."""
    totals = with_latest_year(enrollment_totals(star.fact(ENROLLMENT)))
    recent_totals = filter_to_schools(
        totals.filter("school_year >= latest_year - 1L"), star
    )
    per_district = recent_totals.groupBy("dist_code").agg(
        *aliased_columns(
            school_year="max(school_year)",
            schools="count_if(school_year = latest_year)",
            total_enrolled="sum(total_enrolled) FILTER (WHERE school_year = latest_year)",
            prior_enrolled="sum(total_enrolled) FILTER (WHERE school_year < latest_year)",
        )
    )
    return per_district.filter("schools > 0")


def attendance_headline(star: Star) -> DataFrame:
    """Return All Students attendance and chronic absence per district in the latest year."""
    attendance = with_latest_year(star.fact(ATTENDANCE, IS_ALL_STUDENTS))
    per_org = (
        attendance.filter("school_year = latest_year")
        .groupBy(*ORG_YEAR)
        .agg(*aliased_columns(**_RATE_PARTIAL_AGGS))
    )
    return _district_rates(filter_to_schools(per_org, star), ("school_year",))


def attendance_by_group(star: Star) -> DataFrame:
    """Return attendance per district, year and student group. Groups overlap, so are not pooled."""
    group_keys = ("school_year", "student_group")
    rates = _district_rates(
        sums_per_school(star.fact(ATTENDANCE), star, group_keys, **_RATE_PARTIAL_AGGS),
        group_keys,
    )
    return STUDENT_GROUP.with_derived(rates).selectExpr(
        *DISTRICT_YEAR, "student_group", "is_all_students", "schools", *_RATES
    )


def trend(star: Star) -> DataFrame:
    """Return enrollment and attendance per district and year, with year-over-year comparisons."""
    yearly_metrics = (
        filter_to_schools(operations_figures(star), star)
        .groupBy(*DISTRICT_YEAR)
        .agg(
            *aliased_columns(
                total_enrolled="sum(total_enrolled)", attend_rate="avg(attend_rate)"
            )
        )
    )
    return yearly_metrics.selectExpr(
        "*",
        f"total_enrolled - {prior_year_value('total_enrolled', 'dist_code')} AS enrolled_change",
        f"{prior_year_value('attend_rate', 'dist_code')} AS prior_attend_rate",
    )


def by_school(star: Star) -> DataFrame:
    """Return latest-year metrics per school, ranked by enrollment within each district."""
    metrics = with_latest_year(operations_figures(star), among=star.fact(ENROLLMENT))
    schools = filter_to_schools(
        metrics.filter("school_year = latest_year"), star
    ).selectExpr(
        "dist_code",
        "org_code",
        "org_name AS school_name",
        "school_year",
        "total_enrolled",
        "attend_rate",
    )
    return with_rank(schools, ("dist_code",), "total_enrolled", "size_rank")


def enrollment_by_grade(star: Star) -> DataFrame:
    """Return enrollment per district, year and grade, with each grade's share."""
    per_grade = (
        star.described(ENROLLMENT)
        .filter(IS_SCHOOL)
        .groupBy(*DISTRICT_YEAR, "grade_code")
        .agg(*aliased_columns(grade_order=GRADE_ORDER, enrolled="sum(enrolled)"))
    )
    district_total = "sum(enrolled) OVER (PARTITION BY dist_code, school_year)"
    return per_grade.selectExpr("*", f"{ratio('enrolled', district_total)} AS share")


def staffing_by_category(star: Star) -> DataFrame:
    """Return staff FTE per district and year, as the reported total and separately by category."""
    group_keys = ("school_year", "is_all", "jobclass_cat")
    staffing = JOBCLASS.with_derived(star.fact(STAFFING))
    # Sum integer tenths as a bigint. A decimal sum would shuffle much wider values.
    per_school = sums_per_school(
        staffing, star, group_keys, tenths="sum(CAST(fte_total * 10 AS bigint))"
    )
    return per_school.groupBy("dist_code", *group_keys).agg(
        *aliased_columns(
            schools="count(*)", fte_total="CAST(sum(tenths) * 0.1 AS decimal(20,1))"
        )
    )


def students_per_staff(star: Star) -> DataFrame:
    """Return students per FTE for each org and year that reports enrollment or staffing."""
    staff_totals = (
        star.fact(STAFFING, f"{IS_ALL_JOBS} AND fte_total IS NOT NULL")
        .groupBy(*ORG_YEAR)
        .agg(*aliased_columns(fte_total="sum(fte_total)"))
    )
    joined_df = enrollment_totals(star.fact(ENROLLMENT)).join(
        staff_totals, list(ORG_YEAR), "full"
    )
    return joined_df.selectExpr(
        "*", f"{ratio('total_enrolled', 'fte_total')} AS students_per_fte"
    )


def highest_chronic_absence(star: Star, schools: int = TOP_SCHOOLS) -> DataFrame:
    """Return the top N schools by chronic absence rate in each district and year.

    Spark keeps only each task's top N before the shuffle, so a large district causes no skew.
    """
    rate_column = "pct_chronic_abs_10"
    per_org = (
        star.fact(ATTENDANCE, f"{IS_ALL_STUDENTS} AND {is_percentage(rate_column)}")
        .groupBy(*ORG_YEAR)
        .agg(
            *aliased_columns(**{rate_column: rounded_mean(rate_column, "decimal(5,2)")})
        )
    )
    window_spec = (
        f"PARTITION BY dist_code, school_year ORDER BY {rate_column} DESC, org_code"
    )
    ranked_df = filter_to_schools(per_org, star).selectExpr(
        *DISTRICT_YEAR,
        f"row_number() OVER ({window_spec}) AS place",
        "org_code",
        "org_name AS school_name",
        rate_column,
    )
    return ranked_df.filter(f"place <= {schools}")


def _district_rates(per_school: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute mean rates over a district's rows from per-school partial sums and counts."""
    mean_exprs = {
        rate: ratio(f"sum({rate}_sum) * 0.01", f"sum({rate}_count)") for rate in _RATES
    }
    return per_school.groupBy("dist_code", *group_keys).agg(
        *aliased_columns(schools="count(*)", **mean_exprs)
    )
