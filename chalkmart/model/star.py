"""Star schema access for views, checks and reports, backed by stored tables or by staging."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chalkmart.functions.expressions import ALWAYS_TRUE
from chalkmart.model.dimensions import SCHOOL, Dimension, org_rows
from chalkmart.model.facts import EXPENDITURES, FACTS, Fact
from chalkmart.operators.lookup import Lookup
from chalkmart.sources.folders import checkpoint
from chalkmart.sources.inputs import Staging, StagingFolder
from chalkmart.sources.warehouse import Snapshot


class Star(ABC):
    """Interface to the facts, the dimensions and their source staging tables."""

    def __init__(self, spark: SparkSession, staging: Staging):
        self.spark = spark
        self.staging = staging

    @property
    def facts(self) -> list[Fact]:
        """The facts whose subject has a staging table."""
        return [fact for fact in FACTS if fact.subject in self.staging]

    @abstractmethod
    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's natural key and attributes."""

    @property
    @abstractmethod
    def orgs(self) -> Lookup:
        """A lookup of org attributes on the join key used by the facts."""

    @abstractmethod
    def join_key(self, dimension: Dimension) -> tuple[str, ...]:
        """Return the columns that join facts to the dimension."""

    @abstractmethod
    def fact(self, fact: Fact, where: str = ALWAYS_TRUE) -> DataFrame:
        """Return a fact's natural keys and measures."""

    @abstractmethod
    def described(self, fact: Fact, where: str = ALWAYS_TRUE) -> DataFrame:
        """Return a fact with all its dimension attributes. `where` may use only fact columns."""


class StoredStar(Star):
    """A star schema backed by loaded tables. Facts join to dimensions on surrogate keys."""

    def __init__(self, staging: Staging, snapshot: Snapshot):
        super().__init__(snapshot.spark, staging)
        self.snapshot = snapshot
        self._lookups: dict[DataFrame, Lookup] = {}

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self.snapshot.read(dimension.table)

    @property
    def orgs(self) -> Lookup:
        return self._attributes_by_key(SCHOOL)

    def join_key(self, dimension: Dimension) -> tuple[str, ...]:
        return (dimension.key,)

    def fact(self, fact: Fact, where: str = ALWAYS_TRUE) -> DataFrame:
        return self.snapshot.read(fact.table).filter(where)

    def described(self, fact: Fact, where: str = ALWAYS_TRUE) -> DataFrame:
        fact_df = self.snapshot.read(fact.table)
        salt_cols = (*(dimension.key for dimension in fact.dimensions), *fact.measures)
        df = fact_df.filter(where)
        for dimension in fact.dimensions:
            lookup = self._attributes_by_key(dimension)
            df = lookup.join(df, spread_by=salt_cols, skewed_like=fact_df)
        return df

    def _attributes_by_key(self, dimension: Dimension) -> Lookup:
        """Return the dimension's lookup, cached so that its size is estimated only once.

        The cache is keyed by DataFrame because a table in a draft can still change.
        """
        dim_df = self.dimension(dimension)
        if dim_df not in self._lookups:
            self._lookups[dim_df] = Lookup(
                dim_df.drop(*dimension.natural_key), (dimension.key,)
            )
        return self._lookups[dim_df]


class LiveStar(Star):
    """A star schema computed from staging on demand, for ad hoc queries that don't justify a load.

    There are no surrogate keys, and only the tables and columns that a query uses are read.
    """

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> "LiveStar":
        """Create a `LiveStar` from the staging tables in `data_dir`."""
        return cls(spark, StagingFolder(spark, data_dir))

    def dimension(self, dimension: Dimension) -> DataFrame:
        return dimension.members(self.staging)

    def join_key(self, dimension: Dimension) -> tuple[str, ...]:
        return dimension.natural_key

    def fact(self, fact: Fact, where: str = ALWAYS_TRUE) -> DataFrame:
        df = fact.rows(self.staging[fact.subject], where)
        # The other facts supply the org dimension, so only expenditures can have unknown orgs.
        return self._known_orgs.join(df, "left_semi") if fact is EXPENDITURES else df

    def described(self, fact: Fact, where: str = ALWAYS_TRUE) -> DataFrame:
        staged = self.staging[fact.subject]
        if where == ALWAYS_TRUE:
            df = fact.rows_with_org(staged, self.orgs)
        else:
            df = self.orgs.join(fact.rows(staged, where))
        for dimension in fact.dimensions:
            df = dimension.with_derived(df)
        return df

    @cached_property
    def orgs(self) -> Lookup:
        return Lookup(checkpoint(self.dimension(SCHOOL)), SCHOOL.natural_key)

    @cached_property
    def _known_orgs(self) -> Lookup:
        """A lookup of valid org codes: `orgs` if already cached, else a cheaper key-only lookup."""
        if "orgs" in vars(self):
            return self.orgs
        return Lookup(checkpoint(org_rows(self.staging).distinct()), SCHOOL.natural_key)
