"""Queries that run the corpus operators with production settings on the tables in a data directory.

The directory contains `documents` (doc_id, text, lang), `benchmark` (item_id, text) and `embeddings`
(vec_id, embedding). Where an operator outputs texts or ids, its query returns a digest of them.
"""

from pyspark.sql import DataFrame, SparkSession

from chalkmart.llm import bpe
from chalkmart.llm.decontamination import mark_contamination
from chalkmart.llm.expressions import TEXT
from chalkmart.llm.language_id import LanguageDictionaries, identify_languages
from chalkmart.llm.line_dedup import drop_shared_lines
from chalkmart.llm.lm_scoring import LanguageModel, score_documents
from chalkmart.llm.sharding import TEXT_SIZE, assign_shards
from chalkmart.llm.simhash import near_duplicate_groups
from chalkmart.llm.token_counts import count_tokens
from chalkmart.llm.token_store import TokenStore
from chalkmart.llm.tokenizer_files import tokenizer_path
from chalkmart.llm.vector_search import MultiIndex
from chalkmart.sources.folders import new_shared_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

CONTEXT_TOKENS = 4096
END_ID = 2
NEIGHBOURS = 20
NUM_SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context window."""
    documents = read_table(spark, data_dir, "documents")
    counts_df = count_tokens(documents, tokenizer_path(PIECE_TOKENIZER))
    over_limit_expr = f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    return counts_df.selectExpr("doc_id", "n_bytes", "n_tokens", over_limit_expr)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document and hash the remaining text."""
    deduped_df = drop_shared_lines(
        read_table(spark, data_dir, "documents"), report=True
    )
    return deduped_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", f"sha2({TEXT}, 256) AS kept_sha256"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    hex_expr = "format_string('%016x', fingerprint) AS fingerprint"
    return groups_df.selectExpr("doc_id", hex_expr, "component_id")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 3/4 of the corpus and holding out the rest."""
    documents = read_table(spark, data_dir, "documents")
    held_out_expr = _is_held_out(folds=4)
    dictionaries = LanguageDictionaries.fit(documents.filter(f"NOT {held_out_expr}"))
    return identify_languages(documents, dictionaries).selectExpr(
        "doc_id", f"{held_out_expr} AS held_out", "lang_pred", "score", "rejected"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token shards, then read them back and summarize each document."""
    documents = read_table(spark, data_dir, "documents")
    path = new_shared_folder(spark, "tokens")
    store = TokenStore.write(documents, path, tokenizer_path(WORD_TOKENIZER), END_ID)
    return store.read().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model fitted on 6/7 of the corpus; the rest is held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out_expr = _is_held_out(folds=7)
    model = LanguageModel.fit(
        documents.filter(f"NOT {held_out_expr}"), tokenizer_path(PIECE_TOKENIZER)
    )
    return score_documents(documents, model).selectExpr(
        "doc_id",
        f"{held_out_expr} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = MultiIndex.build(vectors)
    queries = vectors.filter("vec_id % 20 = 0")
    return index.search(queries, NEIGHBOURS, index.probes_for(queries, NEIGHBOURS))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's BPE token ids and of the decoded text."""
    return encode_with_digests(read_table(spark, data_dir, "documents")).drop("ids")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, in id order, to eight contiguous shards of roughly equal byte size."""
    sizes_df = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", f"{TEXT_SIZE} AS size", f"crc32({TEXT}) AS text_crc32"
    )
    return assign_shards(
        sizes_df, NUM_SHARDS, "size", ("doc_id", "text_crc32", "size")
    ).selectExpr(
        *sizes_df.columns, "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    sorted_ids_expr = "sort_array(CAST(item_ids AS array<string>))"
    return mark_contamination(*tables).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2(array_join({sorted_ids_expr}, ','), 256) AS items_sha256",
        "contaminated",
    )


def encode_with_digests(documents: DataFrame) -> DataFrame:
    """Return each document's packed BPE `ids`, token count and round-trip digests."""
    return bpe.round_trip(documents, tokenizer_path(BYTE_TOKENIZER)).selectExpr(
        "doc_id",
        "octet_length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def _is_held_out(folds: int) -> str:
    """Build a SQL predicate that holds out ids hashing to fold 2. Null ids are never held out."""
    return f"(crc32(string(doc_id)) % {folds} <=> 2)"
