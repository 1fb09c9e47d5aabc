"""A five-stage pipeline that turns raw documents into token IDs for training.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the
last preserve their input columns, regardless of name. Empty input produces empty output. See each
stage's operator for how it handles null IDs and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkmart.llm.decontamination import drop_contaminated
from chalkmart.llm.expressions import unique_column_name
from chalkmart.llm.language_id import LanguageDictionaries, drop_unidentified
from chalkmart.llm.line_dedup import drop_shared_lines
from chalkmart.llm.queries import encode_with_digests, read_table
from chalkmart.llm.simhash import drop_near_duplicates
from chalkmart.session import build_session
from chalkmart.sources.folders import new_shared_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including null and empty texts.

    The model is fitted on documents with a `lang` label; without any labels, all rows are dropped.
    """
    return drop_unidentified(docs, LanguageDictionaries.fit(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute `n_chars` for modified documents.

    Every document is retained, even if all of its lines are removed.
    """
    if "n_chars" not in docs.columns:
        return drop_shared_lines(docs)
    original_size_col = unique_column_name(docs, "bytes_before")
    cleaned_df = drop_shared_lines(
        docs.withColumn(original_size_col, F.octet_length("text"))
    )
    n_chars = F.when(
        F.octet_length("text") != F.col(original_size_col), F.length("text")
    )
    return cleaned_df.withColumn("n_chars", F.coalesce(n_chars, "n_chars")).drop(
        original_size_col
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near duplicates.

    Exact duplicates are also removed. All null, empty and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return BPE token `ids` with digests of the IDs and decoded text. Null text has no tokens."""
    return encode_with_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in the data directory.

    Each stage's output is checkpointed as Parquet in the cluster's shared folder, so losing an
    executor never forces an earlier stage to be recomputed.
    """
    checkpoint_dir = new_shared_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "data_dir", help="a folder with the tables documents and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
