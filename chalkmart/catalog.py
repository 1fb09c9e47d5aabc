"""Registry of queries by name. Each takes a session and a data folder and returns a DataFrame."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from chalkmart.plans.analytics import queries as analytics
from chalkmart.plans.loading import queries as loading
from chalkmart.plans.quality import queries as quality
from chalkmart.plans.refresh import queries as refresh
from chalkmart.plans.reports import queries as reports
from chalkmart.plans.staging import queries as staging
from chalkmart.plans.views import queries as views
from chalkmart.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        staging,
        loading,
        views,
        quality,
        reports,
        refresh,
        streaming,
        analytics,
    )
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
