"""Precompute every dashboard measure for every filter combination a user can select.

Means and shares are non-additive, so each filter combination gets its own row. A row holds its
`page` and `panel`, the names of the active `filters`, their values and the panel's measures.
A filter that is not listed in `filters` is null and matches all values; one that is listed and
null matches the rows where that value is missing.

Some filters are required, because summing across their values would double count: enrollment,
staffing and spending are per year, student groups overlap, so do spending categories, and the
staffing toggle `is_all` selects either the totals or their job classes.

Each fact table is read once and pre-aggregated into sums and counts per org. All panels are rolled
up from those aggregates.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain, product

from pyspark.sql import DataFrame

from chalkmart.functions.dates import prior_year_value
from chalkmart.functions.expressions import literal, aliased_columns
from chalkmart.functions.numbers import ratio
from chalkmart.model.dimensions import IS_SCHOOL, JOBCLASS, SCHOOL
from chalkmart.model.facts import (
    ATTENDANCE,
    ENROLLMENT,
    EXPENDITURES,
    FACTS,
    IS_TOTAL_SPEND,
    ORG_YEAR,
    STAFFING,
    Fact,
)
from chalkmart.model.org_years import SUMMARY_MEANS
from chalkmart.model.star import Star
from chalkmart.operators.checks import UniqueRule, pass_fail
from chalkmart.operators.lookup import Lookup
from chalkmart.operators.reshape import union_by_name, summarize_groups
from chalkmart.operators.together import run_concurrently
from chalkmart.plans.quality.star_checks import (
    MEASURE_CHECKS,
    SCHOOL_CODE_CHECK,
    SCHOOL_KEY_CHECK,
)
from chalkmart.plans.reports.rollup import BUCKET_COLUMN, Rollup, task_count
from chalkmart.sources.folders import checkpoint

Slicer = Sequence[tuple[str, ...]]
"""The options of one dashboard control, each given as the filter columns it sets."""

FactAggregates = Mapping[Fact, DataFrame]

FILTER_COLUMNS = (
    "school_year",
    "dist_code",
    "org_code",
    "grade_code",
    "student_group",
    "attend_period",
    "is_all",
    "jobclass_cat",
    "jobclass",
    "category",
    "subcategory",
    "check_name",
    "subject",
)
MEASURES = (
    "total_enrolled",
    "enrolled_change",
    *SUMMARY_MEANS,
    "fte_total",
    "per_pupil_spend",
    "spend_change",
    "amount",
    "category_share",
    "values_checked",
    "fail_count",
    "fail_share",
    "pass_fail",
    "first_year",
    "last_year",
    "years_covered",
    "staging_rows",
    "fact_rows",
)

# Identifies per-capita amounts by their labels. These are averaged across districts.
IS_PER_CAPITA = (
    r"(concat_ws(' ', ind_cat, ind_subcat) RLIKE r'(?i)\b(per|mean|average|median)\b')"
)

_YEAR_SLICER: Slicer = [("school_year",)]
_OPTIONAL_YEAR_SLICER: Slicer = [(), *_YEAR_SLICER]
_OPTIONAL_DISTRICT_SLICER: Slicer = [(), ("dist_code",)]
_OPTIONAL_ORG_SLICER: Slicer = [*_OPTIONAL_DISTRICT_SLICER, ("dist_code", "org_code")]
_ORG_YEAR_KEY = ("school_year", "dist_code", "org_code")

# Columns that define each fact's grain within an org and year.
_DETAIL_COLUMNS = {
    ENROLLMENT: ("grade_code",),
    ATTENDANCE: ("student_group", "attend_period"),
    STAFFING: JOBCLASS.natural_key,
    EXPENDITURES: ("ind_cat", "ind_subcat", "ind_value_type"),
}


def measures(star: Star) -> DataFrame:
    """Return the dashboard measures, with one row per panel and filter combination."""

    def checkpoint_aggregates(fact: Fact, orgs: Lookup) -> DataFrame:
        return checkpoint(aggregate_by_org(star.fact(fact), fact, orgs))

    checkpointed_dfs = run_concurrently(
        star.spark, [partial(checkpoint_aggregates, fact, star.orgs) for fact in FACTS]
    )
    aggregates = dict(zip(FACTS, checkpointed_dfs))
    rollup = Rollup(star.orgs.table)
    panels = [
        *_operations_page(rollup, aggregates),
        *_finance_page(rollup, aggregates),
        *_quality_page(rollup, aggregates, star),
    ]
    return union_by_name(panels).selectExpr(
        "page", "panel", "filters", *FILTER_COLUMNS, *MEASURES
    )


def aggregate_by_org(df: DataFrame, fact: Fact, orgs: Lookup) -> DataFrame:
    """Aggregate a fact into the additive measures the panels need, and join on the org type.

    A fact has about one row per group, so map-side aggregation would only waste memory.
    A single shuffle by org serves both the aggregation and the join.
    """
    agg_exprs = {"fact_rows": "count(*)"}
    for measure in SUMMARY_MEANS if fact is ATTENDANCE else fact.measures:
        agg_exprs |= {
            f"{measure}_sum": f"sum({measure})",
            f"{measure}_count": f"count({measure})",
        }
    for index, check in enumerate(MEASURE_CHECKS):
        if check.fact is fact:
            agg_exprs[f"checked_{index}"] = f"count_if({check.applies})"
            agg_exprs[f"failed_{index}"] = f"count_if({check.fails})"
    group_keys = dict.fromkeys((*orgs.on, *ORG_YEAR, *_DETAIL_COLUMNS[fact]))
    org_lookup = orgs.narrowed("org_type", "dist_code", "true AS is_known")
    partitioned_df = df.repartition(task_count(orgs.table), *orgs.on)
    return org_lookup.join(
        partitioned_df.groupBy(*group_keys).agg(*aliased_columns(**agg_exprs)),
        "left",
        spread_by=(),
    )


def _operations_page(rollup: Rollup, aggregates: FactAggregates) -> list[DataFrame]:
    enrollment_levels = _build_panel(
        rollup,
        aggregates[ENROLLMENT]
        .filter(IS_SCHOOL)
        .withColumnRenamed("enrolled_sum", "total_enrolled"),
        ("operations", "enrollment"),
        [_YEAR_SLICER, _OPTIONAL_ORG_SLICER, [(), ("grade_code",)]],
        ("total_enrolled",),
    )
    attendance_levels = _build_panel(
        rollup,
        aggregates[ATTENDANCE].filter(IS_SCHOOL),
        ("operations", "attendance"),
        [
            _OPTIONAL_YEAR_SLICER,
            _OPTIONAL_ORG_SLICER,
            [("student_group",)],
            [(), ("attend_period",)],
        ],
        [
            f"{measure}_{suffix}"
            for measure in SUMMARY_MEANS
            for suffix in ("sum", "count")
        ],
    )
    staffing_df = JOBCLASS.with_derived(aggregates[STAFFING].filter(IS_SCHOOL))
    staffing_levels = _build_panel(
        rollup,
        staffing_df.withColumnRenamed("fte_total_sum", "fte_total"),
        ("operations", "staffing"),
        [
            _YEAR_SLICER,
            _OPTIONAL_ORG_SLICER,
            [("is_all",)],
            [(), ("jobclass_cat",), JOBCLASS.natural_key],
        ],
        ("fte_total",),
    )
    return [
        *(
            _with_yoy_change(level, "total_enrolled", "enrolled_change")
            for level in enrollment_levels
        ),
        union_by_name(attendance_levels).selectExpr(
            "*", *(f"{_mean_expr(name)} AS {name}" for name in SUMMARY_MEANS)
        ),
        *staffing_levels,
    ]


def _finance_page(rollup: Rollup, aggregates: FactAggregates) -> list[DataFrame]:
    spending_df = (
        aggregates[EXPENDITURES]
        .drop("dist_code")
        .withColumnRenamed("org_code", "dist_code")
    )
    value_columns = ("ind_value_sum", "ind_value_count")
    total_levels = _build_panel(
        rollup,
        spending_df.filter(IS_TOTAL_SPEND),
        ("finance", "spend per pupil"),
        [_OPTIONAL_YEAR_SLICER, _OPTIONAL_DISTRICT_SLICER],
        value_columns,
    )
    total_levels = [
        level.selectExpr("*", f"{_mean_expr('ind_value')} AS per_pupil_spend")
        for level in total_levels
    ]
    category_exprs = (
        "ind_cat AS category",
        "ind_subcat AS subcategory",
        f"int({IS_PER_CAPITA}) AS rates",
    )
    category_spend_df = spending_df.selectExpr("*", *category_exprs).filter(
        f"ind_value_type = 'Amount' AND NOT {IS_TOTAL_SPEND}"
        " AND ind_cat IS NOT NULL AND ind_value_count > 0"
    )
    subcategory_levels = _build_panel(
        rollup,
        category_spend_df,
        ("finance", "spend by category"),
        [_YEAR_SLICER, _OPTIONAL_DISTRICT_SLICER, [("category", "subcategory")]],
        (*value_columns, "rates"),
    )
    return [
        *(
            _with_yoy_change(level, "per_pupil_spend", "spend_change")
            for level in total_levels
        ),
        *chain.from_iterable(map(_category_breakdown, subcategory_levels)),
    ]


def _category_breakdown(parts: DataFrame) -> list[DataFrame]:
    """Return subcategory amounts and their category totals. Only subcategory rows have a share."""
    amount_expr = "IF(rates > 0, ind_value_sum / ind_value_count, ind_value_sum)"
    parts = parts.selectExpr("*", f"CAST({amount_expr} AS decimal(28,2)) AS amount")
    category_keys = ("page", "panel", "filters", "school_year", "dist_code", "category")
    total_expr = f"sum(amount) OVER (PARTITION BY {', '.join(category_keys)})"
    category_totals_df = parts.groupBy(*category_keys).agg(
        *aliased_columns(amount="sum(amount)")
    )
    return [
        parts.selectExpr("*", f"{ratio('amount', total_expr)} AS category_share"),
        category_totals_df.selectExpr(
            "* EXCEPT (filters)", "replace(filters, ',subcategory') AS filters"
        ),
    ]


def _quality_page(
    rollup: Rollup, aggregates: FactAggregates, star: Star
) -> list[DataFrame]:
    org_results = (_org_check_results(df, fact) for fact, df in aggregates.items())
    results_df = checkpoint(
        union_by_name([*org_results, _school_code_check_result(star)])
    )
    check_levels = _build_panel(
        rollup,
        results_df.filter("check_name IS NOT NULL"),
        ("data quality", "checks"),
        [_OPTIONAL_YEAR_SLICER, _OPTIONAL_ORG_SLICER, [(), ("check_name",)]],
        ("values_checked", "fail_count"),
    )
    check_status_df = union_by_name(check_levels).selectExpr(
        "*",
        f"{ratio('fail_count', 'values_checked')} AS fail_share",
        f"{pass_fail('fail_count')} AS pass_fail",
    )
    fact_counts_df = results_df.filter("check_name IS NULL").withColumnRenamed(
        "values_checked", "fact_rows"
    )
    return [
        check_status_df,
        _coverage(rollup, fact_counts_df),
        *_row_counts(rollup, fact_counts_df, star),
    ]


def _coverage(rollup: Rollup, fact_counts_df: DataFrame) -> DataFrame:
    """Compute the year range and year count for each filter combination from its yearly rollup."""
    slicers = [_YEAR_SLICER, _OPTIONAL_ORG_SLICER, [(), ("subject",)]]
    yearly_levels = _build_panel(
        rollup, fact_counts_df, ("data quality", "coverage"), slicers, ("fact_rows",)
    )
    filters = aliased_columns(filters="regexp_replace(filters, '^school_year,?', '')")
    year_bounds = aliased_columns(
        first_year="min(school_year)", last_year="max(school_year)"
    )
    coverage_aggs = (*year_bounds, *aliased_columns(years_covered="count(*)"))
    group_keys = (
        "page",
        "panel",
        *filters,
        "dist_code",
        BUCKET_COLUMN,
        "org_code",
        "subject",
    )
    return union_by_name(
        level.groupBy(*group_keys).agg(*coverage_aggs) for level in yearly_levels
    )


def _row_counts(
    rollup: Rollup, fact_counts_df: DataFrame, star: Star
) -> list[DataFrame]:
    staging_counts = (
        table.selectExpr(
            f"'{subject}' AS subject", "count(*) AS staging_rows", "0L AS fact_rows"
        )
        for subject, table in star.staging.items()
    )
    panel_key = ("data quality", "row counts")
    count_columns = ("staging_rows", "fact_rows")
    return _build_panel(
        rollup,
        union_by_name([fact_counts_df, *staging_counts]),
        panel_key,
        [[(), ("subject",)]],
        count_columns,
    )


def _org_check_results(aggregated_df: DataFrame, fact: Fact) -> DataFrame:
    """Return, per org and year, one row per check plus a total row count with null `check_name`."""
    result_exprs = [_check_result_columns(None, "sum(fact_rows)", "0L")]
    for index, check in enumerate(MEASURE_CHECKS):
        if check.fact is fact:
            result_exprs.append(
                _check_result_columns(
                    check.name, f"sum(checked_{index})", f"sum(failed_{index})"
                )
            )
    if fact is ENROLLMENT:
        orphan_count_expr = "sum(IF(is_known, 0, fact_rows))"
        result_exprs.append(
            _check_result_columns(SCHOOL_KEY_CHECK, "sum(fact_rows)", orphan_count_expr)
        )
    return summarize_groups(aggregated_df, result_exprs, _ORG_YEAR_KEY).selectExpr(
        "*", f"'{fact.subject}' AS subject"
    )


def _school_code_check_result(star: Star) -> DataFrame:
    """Check code uniqueness across the org dimension. The result has no year, district or org."""
    rule = UniqueRule(SCHOOL_CODE_CHECK, SCHOOL.table, SCHOOL.natural_key)
    # Without surrogate keys, the org lookup already holds the codes, so reuse it.
    codes_df = (
        star.orgs.table
        if star.orgs.on == SCHOOL.natural_key
        else star.dimension(SCHOOL)
    )
    result_df = summarize_groups(
        codes_df, [_check_result_columns(rule.name, "count(*)", rule.fail_count)]
    )
    return result_df.filter("values_checked > 0")


def _check_result_columns(
    name: str | None, checked_expr: str, failed_expr: str
) -> dict[str, str]:
    return {
        "check_name": literal(name),
        "values_checked": checked_expr,
        "fail_count": failed_expr,
    }


def _mean_expr(measure: str) -> str:
    return ratio(f"{measure}_sum", f"{measure}_count")


def _with_yoy_change(
    panel_df: DataFrame, measure: str, output_column: str
) -> DataFrame:
    """Add a measure's year-over-year change, holding the other filters constant."""
    other_filters = [
        column
        for column in FILTER_COLUMNS
        if column in panel_df.columns and column != "school_year"
    ]
    prior_year_expr = prior_year_value(
        measure, "filters", BUCKET_COLUMN, *other_filters
    )
    return panel_df.selectExpr("*", f"{measure} - {prior_year_expr} AS {output_column}")


def _build_panel(
    rollup: Rollup,
    df: DataFrame,
    panel_key: tuple[str, str],
    slicers: Sequence[Slicer],
    measure_columns: Sequence[str],
) -> list[DataFrame]:
    """Sum the measures for every combination of slicer options, one DataFrame per rollup level."""
    grouping_sets = [
        sorted(chain(*options), key=FILTER_COLUMNS.index)
        for options in product(*slicers)
    ]
    page, panel = map(literal, panel_key)
    levels = rollup.levels(df, grouping_sets, measure_columns)
    return [
        level.selectExpr("*", f"{page} AS page", f"{panel} AS panel")
        for level in levels
    ]
