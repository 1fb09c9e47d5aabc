"""Row-level security: restrict each user to the rows of the orgs they are granted."""

from functools import cached_property

from pyspark.sql import DataFrame

from chalkmart.functions.expressions import ALWAYS_TRUE, literal, aliased_columns
from chalkmart.model.dimensions import SCHOOL, Dimension
from chalkmart.model.facts import (
    ATTENDANCE,
    ENROLLMENT,
    EXPENDITURES,
    FACTS,
    ORG_YEAR,
    STAFFING,
    Fact,
)
from chalkmart.model.org_years import HEADLINE_COLUMNS, operations_figures
from chalkmart.model.star import Star
from chalkmart.operators.lookup import Lookup
from chalkmart.operators.reshape import union_by_name, summarize_groups, unpivot_groups
from chalkmart.sources.folders import checkpoint

_SCOPE_KEY = ("access_level", "scope_code")
_ORG_SCOPES = (
    {"access_level": "'school'", "scope_code": "org_code"},
    {"access_level": "'district'", "scope_code": "dist_code"},
)
# Maps each curated view to its source fact and an expression for its row count per org and year.
_VIEW_ROWS = {
    "vw_enrollment": (ENROLLMENT, "count"),
    "vw_enrollment_by_school": (ENROLLMENT, "1"),
    "vw_attendance": (ATTENDANCE, "count"),
    "vw_staffing": (STAFFING, "count"),
    "vw_expenditures": (EXPENDITURES, "count"),
    "vw_operations_summary": (ENROLLMENT, "1"),
}


class UserStar(Star):
    """A star schema filtered to one user's entitlements. Supports all curated views and reports.

    A user without a valid grant sees no rows. Staging tables are always empty.
    """

    def __init__(self, star: Star, grants: DataFrame, user_name: str):
        super().__init__(
            star.spark, {name: df.limit(0) for name, df in star.staging.items()}
        )
        user_grants = grants.filter(grants["user_name"] == user_name)
        visible_orgs = resolve_entitlements(star.dimension(SCHOOL), user_grants).drop(
            "user_name"
        )
        self._star = star
        self._shown = Lookup(checkpoint(visible_orgs), ("org_code",))

    def dimension(self, dimension: Dimension) -> DataFrame:
        dim_df = self._star.dimension(dimension)
        return self._restrict(dim_df) if dimension is SCHOOL else dim_df

    @cached_property
    def orgs(self) -> Lookup:
        all_orgs = self._star.orgs
        return Lookup(
            checkpoint(self.dimension(SCHOOL).selectExpr(*all_orgs.table.columns)),
            all_orgs.on,
        )

    def join_key(self, dimension: Dimension) -> tuple[str, ...]:
        return self._star.join_key(dimension)

    def fact(self, fact: Fact, where: str = ALWAYS_TRUE) -> DataFrame:
        return self._restrict(self._star.fact(fact, where))

    def described(self, fact: Fact, where: str = ALWAYS_TRUE) -> DataFrame:
        return self._restrict(self._star.described(fact, where))

    def _restrict(self, df: DataFrame) -> DataFrame:
        return self._shown.join(df, "left_semi")


def resolve_entitlements(orgs: DataFrame, grants: DataFrame) -> DataFrame:
    """Expand grants into (`user_name`, `org_code`) pairs, deduplicating overlapping grants.

    A grant with an unknown access level or a missing scope code gives no access.
    """
    grant_lookup = Lookup(
        checkpoint(grants.selectExpr("user_name", *_SCOPE_KEY).distinct()), _SCOPE_KEY
    )
    scopes = unpivot_groups(orgs, ("org_code",), _ORG_SCOPES)
    return grant_lookup.join(scopes).selectExpr("user_name", "org_code").distinct()


def join_entitlements(df: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Return each row once per user who has access to its org."""
    return (
        Lookup(checkpoint(entitlements), ("org_code",))
        .join(df)
        .selectExpr("user_name", *df.columns)
    )


def summary_by_user(star: Star, grants: DataFrame) -> DataFrame:
    """Return enrollment and attendance per user, for the orgs granted to them."""
    metrics = operations_figures(star).selectExpr(*HEADLINE_COLUMNS)
    return join_entitlements(
        metrics, resolve_entitlements(star.dimension(SCHOOL), grants)
    )


def visibility_audit(star: Star, grants: DataFrame) -> DataFrame:
    """Count the `visible_rows` and `visible_orgs` of each curated view in each user's `UserStar`.

    Each grant joins to one pre-aggregated row, even if its district has a third of all orgs.
    A user's district-level grant supersedes their school-level grants in that district.
    """
    scope_counts = Lookup(checkpoint(_counts_per_scope(star)), _SCOPE_KEY)
    count_columns = [name for name in scope_counts.added_columns if name != "dist_code"]
    per_grant = scope_counts.join(
        grants.selectExpr("user_name", *_SCOPE_KEY).distinct(), "left"
    )
    count_template = (
        "coalesce(max({0}) FILTER (WHERE access_level = 'district'), sum({0}), 0)"
    )
    per_district = per_grant.groupBy("user_name", "dist_code").agg(
        *aliased_columns(
            **{name: count_template.format(name) for name in count_columns}
        )
    )
    view_aggs = [
        {
            "view_name": literal(view),
            "visible_rows": f"sum({view}_rows)",
            "visible_orgs": f"sum({view}_orgs)",
        }
        for view in _VIEW_ROWS
    ]
    return summarize_groups(per_district, view_aggs, ("user_name",))


def _counts_per_scope(star: Star) -> DataFrame:
    """Count each view's rows and orgs for every grantable scope (org or district)."""
    per_year = []
    for fact in FACTS:
        count_exprs = (
            f"{expr} AS {view}"
            for view, (source, expr) in _VIEW_ROWS.items()
            if source is fact
        )
        per_year.append(
            star.fact(fact)
            .groupBy(*ORG_YEAR)
            .count()
            .selectExpr("org_code", *count_exprs)
        )
    aggs = aliased_columns(**{view: f"sum({view})" for view in _VIEW_ROWS})
    per_org = (
        union_by_name(per_year)
        .groupBy("org_code")
        .agg(*aggs)
        .join(star.dimension(SCHOOL), "org_code")
    )
    scoped_df = unpivot_groups(per_org, ("dist_code", *_VIEW_ROWS), _ORG_SCOPES)
    return scoped_df.groupBy(*_SCOPE_KEY, "dist_code").agg(
        *aliased_columns(**{f"{view}_rows": f"sum({view})" for view in _VIEW_ROWS}),
        *aliased_columns(**{f"{view}_orgs": f"count({view})" for view in _VIEW_ROWS}),
    )
