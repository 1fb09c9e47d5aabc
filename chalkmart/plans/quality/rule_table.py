"""Table-driven range rules, so that adding a check requires no code change.

Regardless of the number of rules, each staging table is scanned once, reading only the columns the
rules reference. The values are then joined to the rules, which are not collected to the driver.
"""

from collections import defaultdict

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import (
    array_of,
    pushdown_barrier,
    is_in,
    literal,
    aliased_columns,
)
from chalkmart.model.cells import ANY_NUMBER
from chalkmart.operators.checks import pass_fail
from chalkmart.operators.lookup import Lookup
from chalkmart.operators.reshape import union_by_name, unpivot_groups
from chalkmart.sources.inputs import Staging
from chalkmart.sources.layouts import ORG_COLUMN, STAGING_COLUMNS

# Identifies a rule's target: "subject.column" or "subject.column.filter_column".
_TARGET_KEY = "concat_ws('.', subject, column_name, filter_column)"
_VIOLATION_CONDITION = (
    "value < min_value OR (min_exclusive AND value = min_value) OR value > max_value"
)
_CELL_SCHEMA = (
    "sy string, org_code string, target int, filter_text string, raw_value string"
)


def rule_results(staging: Staging, rules: DataFrame) -> DataFrame:
    """Return each rule's failure count and status. Rules on unknown columns are 'INVALID'."""
    is_valid = _valid_rule_condition(staging)
    cells, rule_lookup = _cells_and_rules(staging, rules.filter(is_valid))
    # Values are highly repetitive, so pre-aggregate to parse each distinct string only once.
    value_counts = cells.groupBy("target", "filter_text", "raw_value").count()
    failures = (
        _find_violations(value_counts, rule_lookup)
        .groupBy("rule_id")
        .agg(*aliased_columns(failed="sum(count)"))
    )
    return rules.join(failures, "rule_id", "left").selectExpr(
        "rule_id",
        "check_name",
        f"IF({is_valid}, coalesce(failed, 0), NULL) AS fail_count",
        f"IF({is_valid}, {pass_fail('coalesce(failed, 0)')}, 'INVALID') AS pass_fail",
    )


def rule_violations(staging: Staging, rules: DataFrame) -> DataFrame:
    """Return one row for each pair of a valid rule and a staged row that violates it."""
    violations = _find_violations(
        *_cells_and_rules(staging, rules.filter(_valid_rule_condition(staging)))
    )
    return violations.selectExpr(
        "rule_id", "sy", "org_code", "raw_value", "value AS bad_value"
    )


def _valid_rule_condition(staging: Staging) -> str:
    def build_subject_condition(subject: str) -> str:
        columns = STAGING_COLUMNS[subject]
        is_valid_filter = (
            f"(filter_column IS NULL OR {is_in('filter_column', columns)})"
        )
        return f"(subject = '{subject}' AND {is_in('column_name', columns)} AND {is_valid_filter})"

    return "(" + " OR ".join(map(build_subject_condition, staging)) + ")"


def _cells_and_rules(staging: Staging, rules: DataFrame) -> tuple[DataFrame, Lookup]:
    """Return the cells targeted by valid rules, and a lookup from each cell to its rules."""
    bounded_rules = rules.filter("min_value IS NOT NULL OR max_value IS NOT NULL")
    # Safe to collect: valid targets are pairs of a table's columns, so the schemas bound the count.
    targets = sorted(
        row[0] for row in bounded_rules.selectExpr(_TARGET_KEY).distinct().collect()
    )
    rules_by_target = bounded_rules.selectExpr(
        f"int(array_position({array_of(targets)}, {_TARGET_KEY})) AS target",
        "IF(filter_column IS NULL, '', filter_text) AS filter_text",
        "rule_id",
        "min_value",
        "max_value",
        "min_exclusive",
    )
    cells = _target_cells(staging, targets) or [
        rules.sparkSession.createDataFrame([], _CELL_SCHEMA)
    ]
    return union_by_name(cells), Lookup(rules_by_target, ("target", "filter_text"))


def _target_cells(staging: Staging, targets: list[str]) -> list[DataFrame]:
    """Unpivot each table's targets into rows of 1-based target index, filter text and raw value."""
    groups_by_subject = defaultdict(list)
    for index, target in enumerate(targets, start=1):
        subject, column, *filter_column = target.split(".")
        filter_text = filter_column[0] if filter_column else "''"
        groups_by_subject[subject].append(
            {"target": literal(index), "filter_text": filter_text, "raw_value": column}
        )
    return [
        unpivot_groups(
            staging[subject], ("sy", f"{ORG_COLUMN[subject]} AS org_code"), groups
        )
        for subject, groups in groups_by_subject.items()
    ]


def _find_violations(cells: DataFrame, rule_lookup: Lookup) -> DataFrame:
    value = pushdown_barrier(ANY_NUMBER.read("raw_value"))
    return (
        rule_lookup.join(cells)
        .selectExpr("*", f"{value} AS value")
        .filter(_VIOLATION_CONDITION)
    )
