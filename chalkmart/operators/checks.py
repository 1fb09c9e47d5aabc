"""Named validation rules for data quality reports and constraints that storage doesn't enforce."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import literal, aliased_columns
from chalkmart.operators.reshape import union_by_name, summarize_groups, unpivot_groups

ReadTable = Callable[[str], DataFrame]


class ConstraintViolation(Exception):
    """Raised when a table violates a constraint that must hold before it is published."""


@dataclass(frozen=True)
class RowRule:
    """Counts the rows for which the predicate `fails` is true."""

    name: str
    table: str
    fails: str

    @property
    def fail_count(self) -> str:
        return f"count_if({self.fails})"


@dataclass(frozen=True)
class UniqueRule:
    """Reports a failure count of 1 if any key is duplicated or contains a null, otherwise 0."""

    name: str
    table: str
    columns: tuple[str, ...]

    @property
    def fail_count(self) -> str:
        return f"least(count(*) - count(DISTINCT {', '.join(self.columns)}), 1)"


@dataclass(frozen=True)
class ForeignKeyRule:
    """Counts the rows whose `column` is null or missing from the same column of `parent`."""

    name: str
    table: str
    column: str
    parent: str


Rule = RowRule | UniqueRule | ForeignKeyRule


def pass_fail(fail_count: str) -> str:
    """Return a SQL expression that maps a failure count to 'PASS' or 'FAIL'."""
    return f"IF({fail_count} = 0, 'PASS', 'FAIL')"


def run_checks(read: ReadTable, rules: Sequence[Rule]) -> DataFrame:
    """Return one result row per rule, with `check_name`, `fail_count` and `pass_fail`.

    A table is scanned once per foreign key data type, and once for all its other rules.
    """
    checks_by_table = defaultdict(list)
    fk_groups = defaultdict(list)
    for rule in rules:
        if isinstance(rule, ForeignKeyRule):
            fk_groups[rule.table, read(rule.table).schema[rule.column].dataType].append(
                rule
            )
        else:
            checks_by_table[rule.table].append(
                _check_result_columns(rule.name, rule.fail_count)
            )
    results = [
        summarize_groups(read(table), checks)
        for table, checks in checks_by_table.items()
    ]
    return union_by_name(
        results + [_check_foreign_keys(read, group) for group in fk_groups.values()]
    )


def enforce(read: ReadTable, rules: Sequence[Rule]) -> None:
    """Raise `ConstraintViolation` unless every rule passes."""
    failed_checks = run_checks(read, rules).filter("fail_count > 0").collect()
    if failed_checks:
        raise ConstraintViolation(
            "; ".join(
                sorted(f"{row.check_name}: {row.fail_count}" for row in failed_checks)
            )
        )


def _check_result_columns(name: str, fail_count: str) -> dict[str, str]:
    status_expr = pass_fail(fail_count)
    return {
        "check_name": literal(name),
        "fail_count": fail_count,
        "pass_fail": status_expr,
    }


def _check_foreign_keys(read: ReadTable, rules: Sequence[ForeignKeyRule]) -> DataFrame:
    """Count foreign key violations, pre-aggregating by key value to avoid skew in the anti join."""
    column_groups = [
        {"rule": literal(index), "value": rule.column}
        for index, rule in enumerate(rules)
    ]
    key_counts_df = (
        unpivot_groups(read(rules[0].table), (), column_groups)
        .groupBy("rule", "value")
        .count()
    )
    parent_keys_df = union_by_name(
        read(rule.parent).select(*aliased_columns(**exprs))
        for rule, exprs in zip(rules, column_groups)
    )
    checks = [
        _check_result_columns(
            rule.name, f"coalesce(sum(count) FILTER (WHERE rule = {index}), 0)"
        )
        for index, rule in enumerate(rules)
    ]
    return summarize_groups(
        key_counts_df.join(parent_keys_df, ["rule", "value"], "left_anti"), checks
    )
