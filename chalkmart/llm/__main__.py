"""Run a corpus query over a data folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chalkmart.llm import queries
from chalkmart.session import build_session

QUERIES = (
    queries.token_counts,
    queries.line_dedup,
    queries.simhash_groups,
    queries.language_id,
    queries.token_files,
    queries.lattice_scores,
    queries.nearest_neighbours,
    queries.bpe_round_trip,
    queries.balanced_shards,
    queries.contamination,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="chalkmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("data_dir", help="a folder of input tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    options.query(spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
