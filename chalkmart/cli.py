"""Build, check, refresh and query a school reporting warehouse."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chalkmart.catalog import QUERIES
from chalkmart.model.star import StoredStar
from chalkmart.plans.loading.increments import add_deliveries
from chalkmart.plans.loading.lengths import LengthViolation
from chalkmart.plans.loading.rebuild import rebuild
from chalkmart.plans.loading.star_load import row_counts
from chalkmart.plans.quality.star_checks import named_checks
from chalkmart.plans.refresh.changes import apply_changes
from chalkmart.plans.reports.access import UserStar
from chalkmart.plans.reports.catalog import REPORTS
from chalkmart.plans.staging.arrivals import ingest_folder
from chalkmart.plans.staging.deliveries import (
    MixedSourcesError,
    load_deliveries,
    read_staging,
)
from chalkmart.plans.staging.verification import verify_staging
from chalkmart.plans.views.catalog import (
    CURATED_VIEWS,
    register_tables,
    register_views,
    publish_datasets,
)
from chalkmart.session import build_session
from chalkmart.sources.csv_folder import read_csv_folder
from chalkmart.sources.inputs import Staging, StagingFolder, read_input
from chalkmart.sources.warehouse import MissingTableError, Snapshot, Warehouse
from chalkmart.streaming.feeds import (
    FEED_TABLES,
    process_new_files,
    process_new_updates,
)

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show its result or write it to `--output`."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("chalkmart").setLevel(logging.INFO)
    try:
        result_df = options.run(
            SparkSession.getActiveSession() or build_session(), options
        )
    except MissingTableError as error:
        raise SystemExit(f"{error}: run 'rebuild' first") from error
    except MixedSourcesError as error:
        raise SystemExit(str(error)) from error
    except LengthViolation as error:
        _output_result(error.values, options)
        raise SystemExit(f"{error}: nothing was published") from error
    _output_result(result_df, options)


def _output_result(result_df: DataFrame, options: Options) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=60)


def _stage(spark: SparkSession, options: Options) -> DataFrame:
    """Load a folder of CSV files into the staging tables."""
    with Warehouse(spark, options.warehouse).update() as draft:
        return load_deliveries(draft, *read_csv_folder(spark, options.csv_folder))


def _ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Stage only those CSV files of a folder that are new."""
    return ingest_folder(Warehouse(spark, options.warehouse), options.csv_folder)


def _add(spark: SparkSession, options: Options) -> DataFrame:
    """Stage a folder's new CSV files and add their rows to the stored star."""
    external_staging = (
        StagingFolder(spark, options.staging) if options.staging else None
    )
    load = partial(add_deliveries, outside=external_staging)
    return ingest_folder(Warehouse(spark, options.warehouse), options.csv_folder, load)


def _verify(spark: SparkSession, options: Options) -> DataFrame:
    """Run the sanity checks on staging."""
    with Warehouse(spark, options.warehouse).update() as draft:
        return verify_staging(draft, _resolve_staging(draft, options))


def _rebuild(spark: SparkSession, options: Options) -> DataFrame:
    """Build the dimensions and facts afresh from staging."""
    warehouse = Warehouse(spark, options.warehouse)
    return rebuild(
        warehouse, _resolve_staging(warehouse.current(), options), options.check_lengths
    )


def _check(spark: SparkSession, options: Options) -> DataFrame:
    """Run the named quality checks on the stored star."""
    return named_checks(_star(Warehouse(spark, options.warehouse).current(), options))


def _publish(spark: SparkSession, options: Options) -> DataFrame:
    """Write the ten views as one set of datasets for the dashboard."""
    with Warehouse(spark, options.warehouse).update() as draft:
        return publish_datasets(draft, _star(draft, options))


def _report(spark: SparkSession, options: Options) -> DataFrame:
    """Run one of the dashboard's reports on the stored star."""
    return REPORTS[options.report](
        _star(Warehouse(spark, options.warehouse).current(), options)
    )


def _view(spark: SparkSession, options: Options) -> DataFrame:
    """Show a curated view as one user may see it, by a data folder's access grants."""
    star = _star(Warehouse(spark, options.warehouse).current(), options)
    grants_df = read_input(spark, options.data_dir, "access_grants")
    return CURATED_VIEWS[options.view](UserStar(star, grants_df, options.user))


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run a statement over the stg_, dim_, fact_ and vw_ names."""
    star = _star(Warehouse(spark, options.warehouse).current(), options)
    register_tables(star)
    register_views(star)
    return spark.sql(options.statement)


def _refresh(spark: SparkSession, options: Options) -> DataFrame:
    """Apply a data folder's enrollment releases and attendance updates to the stored star."""
    releases_df = read_input(spark, options.data_dir, "enrollment_releases")
    updates_df = read_input(spark, options.data_dir, "attendance_updates")
    with Warehouse(spark, options.warehouse).update() as draft:
        apply_changes(draft, releases_df, updates_df)
    return row_counts(draft, sorted(draft.tables))


def _catch_up(spark: SparkSession, options: Options) -> DataFrame:
    """Run each stream of a data folder until it has caught up."""
    warehouse = Warehouse(spark, options.warehouse)
    for table in FEED_TABLES:
        process_new_updates(warehouse, options.data_dir, table)
    return process_new_files(warehouse, options.data_dir)


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a named query straight over a data folder."""
    return QUERIES[options.name](spark, options.data_dir)


def _resolve_staging(snapshot: Snapshot, options: Options) -> Staging:
    if options.staging:
        return StagingFolder(snapshot.spark, options.staging)
    staging = read_staging(snapshot)
    if not staging:
        raise SystemExit(
            f"{snapshot.root} holds no staging: run 'stage' first, or give --staging"
        )
    return staging


def _star(snapshot: Snapshot, options: Options) -> StoredStar:
    return StoredStar(_resolve_staging(snapshot, options), snapshot)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chalkmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    arg_specs = {
        "warehouse": {"help": "the warehouse's folder"},
        "csv_folder": {
            "help": "a folder of CSV files, each with its subject in its name"
        },
        "data_dir": {"help": "a folder of input tables"},
        "statement": {"help": "a Spark SQL statement"},
        "name": {
            "help": "one of: %(choices)s",
            "choices": list(QUERIES),
            "metavar": "name",
        },
        "report": {
            "help": "one of: %(choices)s",
            "choices": list(REPORTS),
            "metavar": "report",
        },
        "view": {
            "help": "one of: %(choices)s",
            "choices": list(CURATED_VIEWS),
            "metavar": "view",
        },
        "user": {"help": "a user's name in the access grants"},
        "--check-lengths": {
            "help": "stop at texts that are too long",
            "action": "store_true",
        },
        "--staging": {
            "help": "take staging from this data folder instead of the warehouse"
        },
        "--output": {"help": "write the whole result as Parquet to this new folder"},
        "--show": {
            "help": "how many rows to print otherwise",
            "type": int,
            "default": 50,
        },
    }

    def add_command(
        name: str, run: Callable[[SparkSession, Options], DataFrame], *arg_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for arg_name in (*arg_names, "--output", "--show"):
            subparser.add_argument(arg_name, **arg_specs[arg_name])

    add_command("stage", _stage, "warehouse", "csv_folder")
    add_command("ingest", _ingest, "warehouse", "csv_folder")
    add_command("verify", _verify, "warehouse", "--staging")
    add_command("rebuild", _rebuild, "warehouse", "--staging", "--check-lengths")
    add_command("add", _add, "warehouse", "csv_folder", "--staging")
    add_command("check", _check, "warehouse", "--staging")
    add_command("publish", _publish, "warehouse", "--staging")
    add_command("report", _report, "warehouse", "report", "--staging")
    add_command("view", _view, "warehouse", "view", "user", "data_dir", "--staging")
    add_command("sql", _sql, "warehouse", "statement", "--staging")
    add_command("refresh", _refresh, "warehouse", "data_dir")
    add_command("catch-up", _catch_up, "warehouse", "data_dir")
    add_command("query", _query, "name", "data_dir")
    return parser
