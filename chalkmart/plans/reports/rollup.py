"""Aggregate many grouping sets at the org, district and overall levels.

Native grouping sets shuffle one copy of each row per set. Here rows are first repartitioned by the
key that all of a level's grouping sets share, then exploded and summed within each partition.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import array_of, is_in, aliased_columns
from chalkmart.operators.lookup import Lookup
from chalkmart.sources.folders import checkpoint

GroupingSet = Sequence[str]
"""The column names of the active filters."""

BUCKET_COLUMN = "lot"
ORGS_PER_BUCKET = 200
ORGS_PER_TASK = 2000


def task_count(orgs: DataFrame) -> int:
    """Return a task count that scales with the orgs, so that each task's aggregates fit in memory.

    Spark would size partitions by compressed bytes, a small fraction of their in-memory size.
    """
    cores = orgs.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(orgs.count() / ORGS_PER_TASK))


class Rollup:
    """Aggregates rows that belong to the given orgs.

    A district's orgs are co-located in one partition, leaving little to shuffle for its totals.
    To limit skew, a large district is split into buckets by org, which go to different tasks.
    """

    def __init__(self, orgs: DataFrame):
        bucket_counts = orgs.groupBy("dist_code").agg(
            *aliased_columns(lots=f"ceil(count(*) / {ORGS_PER_BUCKET})")
        )
        self._large = Lookup(
            checkpoint(bucket_counts.filter("lots > 1")),
            ("dist_code",),
            null_matches=True,
        )
        self._tasks = task_count(orgs)

    def levels(
        self,
        df: DataFrame,
        grouping_sets: Sequence[GroupingSet],
        measures: Sequence[str],
    ) -> list[DataFrame]:
        """Sum the measures, returning one DataFrame per requested level: org, district, overall.

        A grouping set with `org_code` must also include `dist_code`. Every DataFrame has the columns
        of all grouping sets, the active columns' names in `filters`, and `BUCKET_COLUMN`, which is
        null above the org level. Windows and aggregations within `dist_code` and `BUCKET_COLUMN`
        need no further shuffle at the org and district levels.
        """
        columns = list(dict.fromkeys(name for keys in grouping_sets for name in keys))
        org_sets = [keys for keys in grouping_sets if "org_code" in keys]
        district_sets = [
            keys
            for keys in grouping_sets
            if "dist_code" in keys and keys not in org_sets
        ]
        overall_sets = [keys for keys in grouping_sets if "dist_code" not in keys]
        df = df.select(*columns, *measures)
        levels = []
        if org_sets:
            bucketed_df = self._with_lot(df).repartition(
                self._tasks, "dist_code", BUCKET_COLUMN
            )
            subtotal_set = [name for name in columns if name != "org_code"]
            agg_df = _aggregate_grouping_sets(
                bucketed_df,
                [*org_sets, subtotal_set],
                columns,
                measures,
                within=(BUCKET_COLUMN,),
            )
            levels.append(agg_df.filter(f"setting < {len(org_sets)}"))
            df = agg_df.filter(f"setting = {len(org_sets)}").select(*columns, *measures)
        if district_sets:
            df = df.repartition(self._tasks, "dist_code")
        for level_sets in filter(None, (district_sets, overall_sets)):
            levels.append(
                _aggregate_grouping_sets(df, level_sets, columns, measures).selectExpr(
                    "*", f"NULL AS {BUCKET_COLUMN}"
                )
            )
        return [level.drop("setting") for level in levels]

    def _with_lot(self, df: DataFrame) -> DataFrame:
        joined_df = self._large.join(df, "left", spread_by=("org_code",))
        bucket_expr = "pmod(xxhash64(org_code), coalesce(lots, 1))"
        return joined_df.selectExpr(*df.columns, f"{bucket_expr} AS {BUCKET_COLUMN}")


def _aggregate_grouping_sets(
    df: DataFrame,
    grouping_sets: Sequence[GroupingSet],
    columns: Sequence[str],
    measures: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Emulate GROUPING SETS while preserving partitioning on the columns common to every set."""
    key_exprs = list(within)
    for name in columns:
        set_ids = [set_id for set_id, keys in enumerate(grouping_sets) if name in keys]
        masked_expr = f"IF({is_in('setting', set_ids)}, {name}, NULL) AS {name}"
        key_exprs.append(name if len(set_ids) == len(grouping_sets) else masked_expr)
    labels = array_of(",".join(keys) for keys in grouping_sets)
    return (
        df.selectExpr("*", f"explode({array_of(range(len(grouping_sets)))}) AS setting")
        .selectExpr("setting", *key_exprs, *measures)
        .groupBy("setting", *within, *columns)
        .agg(*aliased_columns(**{name: f"sum({name})" for name in measures}))
        .selectExpr("*", f"{labels}[setting] AS filters")
    )
