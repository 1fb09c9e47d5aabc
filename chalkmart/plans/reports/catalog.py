"""Registry of the reports that depend only on a star schema and so can run on the stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from chalkmart.model.star import Star
from chalkmart.plans.reports import dashboard, demographics, finance, operations

REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    "kpi_enrollment": operations.enrollment_headline,
    "kpi_attendance": operations.attendance_headline,
    "operations_trend": operations.trend,
    "school_breakdown": operations.by_school,
    "attendance_group_toggle": operations.attendance_by_group,
    "staffing_total_toggle": operations.staffing_by_category,
    "enrollment_grade_slice": operations.enrollment_by_grade,
    "students_per_fte": operations.students_per_staff,
    "chronic_absence_top_schools": operations.highest_chronic_absence,
    "spend_trend": finance.spend_per_pupil,
    "spend_category_share": finance.spend_by_category,
    "attendance_group_gaps": demographics.attendance_gaps,
    "dashboard_measures": dashboard.measures,
}
