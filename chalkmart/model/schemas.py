"""Schemas of the stored dimension and fact tables.

`released_at` and `update_id` identify the incremental delivery a row came from, and are null for
rows loaded from staging. For expenditures, `org_code` is the district's code.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "dim.date": "date_key bigint, school_year int, sy_label string",
    "dim.school": """
        school_key bigint, org_code string,
        org_name string, org_type string, dist_code string, dist_name string""",
    "dim.grade": "grade_key bigint, grade_code string, grade_order int, grade_label string",
    "dim.student_group": "student_group_key bigint, student_group string, is_all_students boolean",
    "dim.jobclass": "jobclass_key bigint, jobclass_cat string, jobclass string, is_all boolean",
    "fact.enrollment": """
        school_key bigint, date_key bigint, grade_key bigint,
        org_code string, school_year int, grade_code string,
        enrolled int,
        released_at timestamp""",
    "fact.attendance": """
        school_key bigint, date_key bigint, student_group_key bigint,
        org_code string, school_year int, student_group string, attend_period string,
        attend_rate decimal(5,2), avg_days_absent decimal(6,2),
        pct_chronic_abs_10 decimal(5,2), pct_chronic_abs_20 decimal(5,2),
        update_id bigint""",
    "fact.staffing": """
        school_key bigint, date_key bigint, jobclass_key bigint,
        org_code string, school_year int, jobclass_cat string, jobclass string,
        fte_total decimal(10,1)""",
    "fact.expenditures": """
        school_key bigint, date_key bigint,
        org_code string, school_year int, ind_cat string, ind_subcat string,
        ind_value decimal(18,2), ind_value_type string""",
}

# Maximum lengths of the stored string columns, in characters. Enforcement is opt-in.
TEXT_LENGTHS = {
    "dim.date": {"sy_label": 9},
    "dim.school": {
        "org_code": 20,
        "org_name": 200,
        "org_type": 50,
        "dist_code": 20,
        "dist_name": 200,
    },
    "dim.student_group": {"student_group": 100},
    "dim.jobclass": {"jobclass_cat": 200, "jobclass": 200},
    "fact.attendance": {"attend_period": 20},
    "fact.expenditures": {"ind_cat": 200, "ind_subcat": 200, "ind_value_type": 50},
}


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Conform `df` to the table's columns and types, filling missing columns with null."""
    return df.to(StructType.fromDDL(TABLE_SCHEMAS[table]))
