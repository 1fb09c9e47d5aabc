"""Demographic reports: the staging columns that the facts omit, and attendance gaps by group."""

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import literal, aliased_columns
from chalkmart.functions.numbers import ratio, rounded_mean
from chalkmart.model.cells import COUNT, FTE, PERCENT
from chalkmart.model.dimensions import IS_ALL_JOBS, IS_ALL_STUDENTS, IS_SCHOOL
from chalkmart.model.facts import ATTENDANCE, ORG_YEAR, STAFFING, filter_valid_org_years
from chalkmart.model.star import Star
from chalkmart.operators.grouping import aggregate_by_partition_key
from chalkmart.operators.reshape import summarize_groups, unpivot_groups
from chalkmart.sources.layouts import PUPIL_GROUPS, PUPIL_NEEDS, STAFF_GROUPS


def pupil_demographics(enrollment: DataFrame) -> DataFrame:
    """Unpivot to one row per staged row and group with a value. Only `PUPIL_NEEDS` have counts."""
    group_exprs = [
        {
            "group_code": literal(group.upper()),
            "count_cell": f"{group}_cnt" if group in PUPIL_NEEDS else "''",
            "share_cell": f"{group}_pct",
        }
        for group in (*PUPIL_GROUPS, *PUPIL_NEEDS)
    ]
    parse_exprs = {
        "pupils": COUNT.read("count_cell"),
        "pct": PERCENT.read("share_cell"),
    }
    unpivoted_df = unpivot_groups(
        filter_valid_org_years(enrollment), ORG_YEAR, group_exprs
    )
    parsed_df = unpivot_groups(unpivoted_df, (*ORG_YEAR, "group_code"), [parse_exprs])
    return parsed_df.filter("pupils IS NOT NULL OR pct IS NOT NULL")


def staff_demographics(staffing: DataFrame) -> DataFrame:
    """Aggregate school detail to each group's FTE and share per district, year and job category.

    A row whose value for a group is suppressed is also excluded from that group's denominator.
    """
    count_columns = {group.upper(): f"{group}_cnt" for group in STAFF_GROUPS}
    detail_df = STAFFING.rows(
        staffing.filter(IS_SCHOOL),
        where=f"NOT {IS_ALL_JOBS} AND fte_total IS NOT NULL",
        carry=("dist_code", *count_columns.values()),
    )
    group_aggs = [
        {
            "group_code": literal(group_code),
            "group_fte": f"sum({FTE.read(column)})",
            "base_fte": f"sum(IF({FTE.read(column)} IS NULL, NULL, fte_total))",
        }
        for group_code, column in count_columns.items()
    ]
    group_totals = summarize_groups(
        detail_df, group_aggs, by=("dist_code", "school_year", "jobclass_cat")
    )
    share = ratio("group_fte", "base_fte")
    return group_totals.filter("group_fte IS NOT NULL").selectExpr(
        "*", f"{share} AS share"
    )


def attendance_gaps(star: Star) -> DataFrame:
    """Compare each group's attendance with the All Students rate per org, year and period."""
    partition_keys = (*ORG_YEAR, "attend_period")
    attendance = star.fact(ATTENDANCE).selectExpr(
        *partition_keys, "student_group", "attend_rate"
    )
    aggs = aliased_columns(group_rate=rounded_mean("attend_rate", "decimal(5,2)"))
    rates = aggregate_by_partition_key(
        attendance, partition_keys, ("student_group",), aggs
    )
    window_clause = f"OVER (PARTITION BY {', '.join(partition_keys)})"
    overall_rate = f"max(IF({IS_ALL_STUDENTS}, group_rate, NULL)) {window_clause}"
    return (
        rates.selectExpr("*", f"{overall_rate} AS all_students_rate")
        .filter(f"group_rate IS NOT NULL AND NOT {IS_ALL_STUDENTS}")
        .selectExpr("*", "group_rate - all_students_rate AS gap")
    )
