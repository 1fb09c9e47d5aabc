"""The five dimension definitions and the extraction of their members from staging."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from chalkmart.functions.dates import year_label
from chalkmart.functions.expressions import all_not_null, array_of, pushdown_barrier
from chalkmart.model.cells import SCHOOL_YEAR
from chalkmart.operators.checks import RowRule, Rule, UniqueRule
from chalkmart.operators.reshape import (
    constant_table,
    distinct_texts,
    first_per_key,
    union_by_name,
)
from chalkmart.sources.inputs import Staging
from chalkmart.sources.layouts import ALL_JOBS, ALL_STUDENTS, GRADE_CODES, GRADES

ORG_SUBJECTS = ("enrollment", "attendance", "staffing")
ORG_ATTRIBUTES = ("org_name", "org_type", "dist_code", "dist_name")

IS_SCHOOL = "(org_type = 'School')"
IS_DISTRICT = "(org_type = 'District')"
IS_ALL_STUDENTS = f"(student_group = '{ALL_STUDENTS}')"
IS_ALL_JOBS = f"(jobclass_cat = '{ALL_JOBS}' AND jobclass = '{ALL_JOBS}')"
GRADE_ORDER = f"CAST(array_position({array_of(GRADE_CODES)}, grade_code) - 1 AS int)"


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table with a surrogate key and one row per natural key.

    `find` extracts the natural keys and their `reported` attributes from staging. `derived`
    attributes are SQL expressions over the natural key.
    """

    name: str
    natural_key: tuple[str, ...]
    find: Callable[[Staging], DataFrame]
    reported: tuple[str, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict)

    @property
    def table(self) -> str:
        return f"dim.{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def constraints(self) -> list[Rule]:
        """The uniqueness and not-null constraints on the stored table."""
        return [
            UniqueRule(f"{self.table} primary key", self.table, (self.key,)),
            UniqueRule(f"{self.table} natural key", self.table, self.natural_key),
            *(
                RowRule(
                    f"{self.table}.{column} not null", self.table, f"{column} IS NULL"
                )
                for column in self.derived
            ),
        ]

    def members(self, staging: Staging) -> DataFrame:
        """Return the dimension rows before surrogate keys are assigned."""
        return self.with_derived(self.find(staging))

    def with_derived(self, df: DataFrame) -> DataFrame:
        """Add the derived attributes to a DataFrame that contains the natural key."""
        return df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in self.derived.items())
        )


def org_rows(staging: Staging, *columns: str) -> DataFrame:
    """Return `org_code` and the given columns from every staged row with a non-null org code."""
    tables = (staging[subject] for subject in ORG_SUBJECTS if subject in staging)
    combined_df = union_by_name(
        table.selectExpr("org_code", *columns) for table in tables
    )
    return combined_df.filter("org_code IS NOT NULL")


def _extract_years(staging: Staging) -> DataFrame:
    raw_years_df = union_by_name(table.selectExpr("sy") for table in staging.values())
    years_df = raw_years_df.selectExpr(
        f"{pushdown_barrier(SCHOOL_YEAR)} AS school_year"
    )
    return years_df.filter("school_year IS NOT NULL").distinct()


def _extract_orgs(staging: Staging) -> DataFrame:
    """Deduplicate orgs by code, keeping the alphabetically first row rather than the latest."""
    versions_df = distinct_texts(org_rows(staging, *ORG_ATTRIBUTES))
    return first_per_key(versions_df, ("org_code",), ORG_ATTRIBUTES)


def _build_grades(staging: Staging) -> DataFrame:
    spark = staging["enrollment"].sparkSession
    return constant_table(spark, ("grade_code",), [(code,) for code in GRADE_CODES])


def _extract_student_groups(staging: Staging) -> DataFrame:
    groups_df = staging["attendance"].selectExpr("stu_grp AS student_group")
    return groups_df.filter("student_group IS NOT NULL").distinct()


def _extract_job_classes(staging: Staging) -> DataFrame:
    key_cols = ("jobclass_cat", "jobclass")
    return (
        staging["staffing"]
        .selectExpr(*key_cols)
        .filter(all_not_null(*key_cols))
        .distinct()
    )


DATE = Dimension(
    "date",
    ("school_year",),
    _extract_years,
    derived={"sy_label": year_label("school_year")},
)
SCHOOL = Dimension("school", ("org_code",), _extract_orgs, reported=ORG_ATTRIBUTES)
GRADE = Dimension(
    "grade",
    ("grade_code",),
    _build_grades,
    derived={
        "grade_order": GRADE_ORDER,
        "grade_label": f"{array_of(grade.label for grade in GRADES)}[{GRADE_ORDER}]",
    },
)
STUDENT_GROUP = Dimension(
    "student_group",
    ("student_group",),
    _extract_student_groups,
    derived={"is_all_students": IS_ALL_STUDENTS},
)
JOBCLASS = Dimension(
    "jobclass",
    ("jobclass_cat", "jobclass"),
    _extract_job_classes,
    derived={"is_all": IS_ALL_JOBS},
)

DIMENSIONS = (DATE, SCHOOL, GRADE, STUDENT_GROUP, JOBCLASS)
