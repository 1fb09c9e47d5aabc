"""The four fact definitions and the transformations that clean their staged rows.

Facts store natural keys alongside surrogate keys. They take little space in Parquet, and they let
reports aggregate and refreshes match rows without joining to a dimension.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkmart.functions.expressions import ALWAYS_TRUE, all_not_null, pushdown_barrier
from chalkmart.model.cells import AMOUNT, COUNT, DAYS, FTE, PERCENT, SCHOOL_YEAR
from chalkmart.model.dimensions import (
    DATE,
    GRADE,
    JOBCLASS,
    SCHOOL,
    STUDENT_GROUP,
    Dimension,
)
from chalkmart.operators.checks import ForeignKeyRule, Rule
from chalkmart.operators.lookup import Lookup
from chalkmart.sources.layouts import GRADES, TOTAL_SPEND_LABEL

ORG_YEAR = ("org_code", "school_year")
IS_TOTAL_SPEND = f"(ind_subcat = '{TOTAL_SPEND_LABEL}')"

_ATTENDANCE_CELLS = {
    "attend_rate": PERCENT.read("attend_rate"),
    "avg_days_absent": DAYS.read("cnt_avg_abs"),
    "pct_chronic_abs_10": PERCENT.read("pct_chron_abs_10"),
    "pct_chronic_abs_20": PERCENT.read("pct_chron_abs_20"),
}


@dataclass(frozen=True, eq=False)
class Fact:
    """A fact table, partitioned by school year.

    `clean` transforms staged rows into natural keys and `measures`, passing the given columns
    through unchanged.
    """

    subject: str
    dimensions: tuple[Dimension, ...]
    measures: tuple[str, ...]
    clean: Callable[[DataFrame, Sequence[str]], DataFrame]

    @property
    def table(self) -> str:
        return f"fact.{self.subject}"

    @property
    def ledger(self) -> str:
        """The name of the table that tracks what refreshes applied since the last full load."""
        return f"ledger.{self.subject}"

    @property
    def has_keys(self) -> str:
        """A SQL predicate that is true when all of a cleaned row's natural keys are non-null."""
        return all_not_null(
            *(name for dim in self.dimensions for name in dim.natural_key)
        )

    @property
    def constraints(self) -> list[Rule]:
        """The foreign key constraints: every key must be non-null and exist in its dimension."""
        return [
            ForeignKeyRule(
                f"{self.table}.{dim.key} foreign key", self.table, dim.key, dim.table
            )
            for dim in self.dimensions
        ]

    def rows(
        self, staged: DataFrame, where: str = ALWAYS_TRUE, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Return the cleaned rows that match `where` and have no null natural keys."""
        cleaned_df = self.clean(staged, carry)
        for measure in self.measures:
            # Block predicate pushdown, which would re-parse the measure for every comparison.
            if measure in where:
                cleaned_df = cleaned_df.withColumn(
                    measure, F.expr(pushdown_barrier(measure))
                )
        return cleaned_df.filter(f"({where}) AND {self.has_keys}")

    def rows_with_org(
        self, staged: DataFrame, org_lookup: Lookup, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Return the result of `rows` joined to the org attributes.

        Wide enrollment rows are joined first, before each is unpivoted into fifteen grade rows.
        """
        if GRADE in self.dimensions:
            salt_cols = ("sy", *(grade.column for grade in GRADES))
            joined_df = org_lookup.join(
                staged.drop(*org_lookup.added_columns),
                "inner",
                salt_cols,
                skewed_like=staged,
            )
            return self.rows(joined_df, carry=(*carry, *org_lookup.added_columns))
        return org_lookup.join(self.rows(staged, carry=carry))


def with_school_year(staged: DataFrame) -> DataFrame:
    """Add a parsed `school_year` column, which is null where the value is invalid."""
    return staged.selectExpr("*", f"{SCHOOL_YEAR} AS school_year")


def filter_valid_org_years(staged: DataFrame) -> DataFrame:
    """Keep staged rows with an org code and a valid `school_year`. Other columns stay unparsed."""
    return with_school_year(staged).filter(all_not_null(*ORG_YEAR))


def _clean_enrollment(staged: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Unpivot to one row per grade, keeping zeros and dropping blanks and non-numeric markers."""
    grade_exprs = (f"{grade.column} AS {grade.code}" for grade in GRADES)
    return (
        staged.selectExpr(
            "org_code", f"{SCHOOL_YEAR} AS school_year", *carry, *grade_exprs
        )
        .unpivot([*ORG_YEAR, *carry], None, "grade_code", "cell")
        .selectExpr(
            "* EXCEPT (cell)", f"{pushdown_barrier(COUNT.read('cell'))} AS enrolled"
        )
        .filter("enrolled IS NOT NULL")
    )


def _clean_attendance(staged: DataFrame, carry: Sequence[str]) -> DataFrame:
    return staged.selectExpr(
        "org_code",
        f"{SCHOOL_YEAR} AS school_year",
        "stu_grp AS student_group",
        "attend_period",
        *(f"{expr} AS {name}" for name, expr in _ATTENDANCE_CELLS.items()),
        *carry,
    )


def _clean_staffing(staged: DataFrame, carry: Sequence[str]) -> DataFrame:
    return staged.selectExpr(
        "org_code",
        f"{SCHOOL_YEAR} AS school_year",
        "jobclass_cat",
        "jobclass",
        f"{FTE.read('fte_total')} AS fte_total",
        *carry,
    )


def _clean_expenditures(staged: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Key expenditures by the district's org code. Percentages are not amounts and become null."""
    return staged.selectExpr(
        "dist_code AS org_code",
        f"{SCHOOL_YEAR} AS school_year",
        "ind_cat",
        "ind_subcat",
        f"{AMOUNT.read('ind_value')} AS ind_value",
        "ind_value_type",
        *carry,
    )


ENROLLMENT = Fact("enrollment", (SCHOOL, DATE, GRADE), ("enrolled",), _clean_enrollment)
ATTENDANCE = Fact(
    "attendance",
    (SCHOOL, DATE, STUDENT_GROUP),
    tuple(_ATTENDANCE_CELLS),
    _clean_attendance,
)
STAFFING = Fact("staffing", (SCHOOL, DATE, JOBCLASS), ("fte_total",), _clean_staffing)
EXPENDITURES = Fact("expenditures", (SCHOOL, DATE), ("ind_value",), _clean_expenditures)

FACTS = (ENROLLMENT, ATTENDANCE, STAFFING, EXPENDITURES)


def referenced_dimensions(facts: Sequence[Fact]) -> list[Dimension]:
    """Return the distinct dimensions referenced by the given facts."""
    return list(
        dict.fromkeys(dimension for fact in facts for dimension in fact.dimensions)
    )
