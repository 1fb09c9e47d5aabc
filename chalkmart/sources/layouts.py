"""Schemas for the four extracts and the supporting input tables.

Every extract column is a string: codes have leading zeros, and numbers can contain commas, percent
signs and suppression markers. Types are never inferred.
"""

from typing import NamedTuple


class Grade(NamedTuple):
    code: str
    label: str

    @property
    def column(self) -> str:
        """The name of this grade's count column in the enrollment extract."""
        return f"{self.code.lower()}_cnt"


# Grades in report order.
GRADES = (
    Grade("PK", "Pre-K"),
    Grade("K", "Kindergarten"),
    Grade("G1", "Grade 1"),
    Grade("G2", "Grade 2"),
    Grade("G3", "Grade 3"),
    Grade("G4", "Grade 4"),
    Grade("G5", "Grade 5"),
    Grade("G6", "Grade 6"),
    Grade("G7", "Grade 7"),
    Grade("G8", "Grade 8"),
    Grade("G9", "Grade 9"),
    Grade("G10", "Grade 10"),
    Grade("G11", "Grade 11"),
    Grade("G12", "Grade 12"),
    Grade("SP", "Special/Ungraded"),
)
GRADE_CODES = tuple(grade.code for grade in GRADES)
GRADE_COLUMNS = tuple(grade.column for grade in GRADES)

# Column prefixes of the demographic groups, in extract order.
ETHNIC_GROUPS = ("aian", "as", "baa", "hl", "mnhl", "nhpi", "wh")
PUPIL_GROUPS = (*ETHNIC_GROUPS, "fe", "ma", "nb")
PUPIL_NEEDS = ("el", "flne", "hn", "li", "ecd", "swd")
STAFF_GROUPS = (*ETHNIC_GROUPS, "fe", "ma")

# Labels of the rollup rows, which share a table with the detail rows they aggregate.
ALL_STUDENTS = "All Students"
ALL_JOBS = "All"
TOTAL_SPEND_LABEL = "Total Expenditures"

# The columns of each extract, in file order.
STAGING_COLUMNS = {
    "enrollment": """
        sy dist_code dist_name org_code org_name org_type total_cnt
        pk_cnt k_cnt g1_cnt g2_cnt g3_cnt g4_cnt g5_cnt g6_cnt g7_cnt g8_cnt g9_cnt g10_cnt g11_cnt
        g12_cnt sp_cnt
        aian_pct as_pct baa_pct hl_pct mnhl_pct nhpi_pct wh_pct fe_pct ma_pct nb_pct
        el_cnt el_pct flne_cnt flne_pct hn_cnt hn_pct li_cnt li_pct ecd_cnt ecd_pct swd_cnt swd_pct
    """.split(),
    "attendance": """
        sy attend_period dist_code dist_name org_code org_name org_type stu_grp
        attend_rate cnt_avg_abs pct_abs_10_days pct_chron_abs_10 pct_chron_abs_20 pct_unexc_10_days
        district_and_school
    """.split(),
    "staffing": """
        sy dist_code dist_name org_code org_name org_type jobclass_cat jobclass fte_total
        aian_cnt aian_pct as_cnt as_pct baa_cnt baa_pct hl_cnt hl_pct mnhl_cnt mnhl_pct
        nhpi_cnt nhpi_pct wh_cnt wh_pct fe_cnt fe_pct ma_cnt ma_pct
    """.split(),
    "expenditures": "sy dist_code dist_name ind_cat ind_subcat ind_value ind_value_type".split(),
}
SUBJECTS = tuple(STAGING_COLUMNS)

# The org key column for each subject. Expenditures are reported at district level only.
ORG_COLUMN = {
    "enrollment": "org_code",
    "attendance": "org_code",
    "staffing": "org_code",
    "expenditures": "dist_code",
}

# The columns that identify a row's subgroup.
SUBGROUP_COLUMNS = {
    "enrollment": (),
    "attendance": ("stu_grp",),
    "staffing": ("jobclass_cat", "jobclass"),
    "expenditures": (),
}

# The columns expected to uniquely identify a row in each extract.
GRAIN = {
    "enrollment": ("sy", "org_code"),
    "attendance": ("sy", "org_code", "attend_period", "stu_grp"),
    "staffing": ("sy", "org_code", "jobclass_cat", "jobclass"),
    "expenditures": ("sy", "dist_code", "ind_cat", "ind_subcat"),
}

# Key columns of the org-level subjects that are matched by exact string comparison.
TEXT_KEY_COLUMNS = ("org_code", "stu_grp", "attend_period", "jobclass_cat", "jobclass")

# Declared maximum lengths of the staging columns, in characters.
DEFAULT_MAX_LENGTH = 20
MAX_LENGTHS = {
    "sy": 10,
    "org_type": 50,
    "ind_value": 50,
    "ind_value_type": 50,
    "stu_grp": 100,
    "dist_name": 200,
    "org_name": 200,
    "jobclass_cat": 200,
    "jobclass": 200,
    "ind_cat": 200,
    "ind_subcat": 200,
    "district_and_school": 400,
}


def string_schema(subject: str) -> str:
    """Return the all-string DDL schema for a subject's extract."""
    return ", ".join(f"{column} string" for column in STAGING_COLUMNS[subject])


INPUT_SCHEMAS = {
    **{f"stg_{subject}": string_schema(subject) for subject in SUBJECTS},
    "landing_files": "file_id bigint, file_name string, subject string, received_at timestamp",
    "landing_lines": "file_id bigint, line_no int, line_text string",
    "enrollment_releases": f"released_at timestamp, {string_schema('enrollment')}",
    "attendance_updates": (
        "update_id bigint, revised_at timestamp, received_at timestamp, is_withdrawn boolean, "
        + string_schema("attendance")
    ),
    "access_grants": "grant_id bigint, user_name string, access_level string, scope_code string",
    "dq_rules": (
        "rule_id bigint, check_name string, subject string, column_name string, "
        "min_value decimal(18,2), max_value decimal(18,2), min_exclusive boolean, "
        "filter_column string, filter_text string"
    ),
}
