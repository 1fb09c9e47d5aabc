"""Text scoring with a subword unigram language model (Kudo, ACL 2018) and a word-level baseline.

The model generates pieces from an existing vocabulary until it emits end-of-sequence (EOS). A
text's probability is the sum over all of its segmentations. Pieces never cross word boundaries, so
the sum factorizes by word and the forward algorithm runs once per distinct word.

Tokens are words split on ASCII whitespace, with A-Z lowercased, followed by one EOS token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkmart.functions.expressions import aliased_columns
from chalkmart.llm.buffers import (
    block_udf,
    iter_block_slices,
    to_byte_buffer,
    from_byte_buffer,
    sum_segments,
)
from chalkmart.llm.expressions import TEXT
from chalkmart.llm.lattice import Lattices, PieceVocabulary
from chalkmart.llm.pretokens import PreTokens
from chalkmart.llm.string_tables import MAX_KEY_BYTES, StringTable
from chalkmart.llm.workers import broadcast_model
from chalkmart.operators.lookup import Lookup
from chalkmart.sources.folders import checkpoint

_LATTICE_BYTES = 2**16
_PARTIAL_SCORES_SCHEMA = (
    "n_words long, n_known long, log_counts double, score double, rare array<binary>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted unigram model. `word_counts` grows with the corpus, so it stays distributed."""

    vocabulary: PieceVocabulary
    log_weights: np.ndarray
    log_end: float
    word_counts: DataFrame
    n_documents: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls, train_df: DataFrame, vocabulary_file: str, passes: int = 2
    ) -> "LanguageModel":
        """Count all tokens in `text` and fit the piece probabilities to those counts.

        Runs `passes` iterations of expectation-maximisation (EM) over all distinct words. The
        vocabulary is fixed, and its scores serve as both the initial values and the prior. With zero
        passes or empty input, they are used as is. Null text counts as a single EOS token, and
        duplicate rows are each counted.
        """
        vocabulary = PieceVocabulary(vocabulary_file)
        vocabulary_bc = broadcast_model(train_df.sparkSession, vocabulary)
        word_counts = checkpoint(_count_words(train_df))
        num_words, num_distinct = word_counts.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        num_documents = train_df.count()
        probabilities = vocabulary.probabilities
        total_pieces = num_words
        for _ in range(passes):
            piece_counts = _expected_piece_counts(
                word_counts, vocabulary_bc, np.log(probabilities)
            )
            smoothed = piece_counts + len(piece_counts) * vocabulary.probabilities
            probabilities = smoothed / smoothed.sum()
            total_pieces = piece_counts.sum()
        eos_probability = (num_documents + 1) / (total_pieces + num_documents + 2)
        return cls(
            vocabulary,
            log_weights=np.log(probabilities * (1 - eos_probability)),
            log_end=math.log(eos_probability),
            word_counts=word_counts,
            n_documents=num_documents,
            n_tokens=num_words + num_documents,
            n_distinct=num_distinct + (num_documents > 0),
        )


def score_documents(
    documents: DataFrame, model: LanguageModel, max_broadcast_words: int = 2**18
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (seen in training), `base_score` and `score` per row.

    `score` is the log10 probability of the full text under the model, and `base_score` is the same
    under add-one smoothed token counts. Null or empty text is scored as a single EOS token. Rows
    with null or duplicate ids are scored independently. Scores are computed in log space, so long
    texts and words never underflow. Other columns are ignored. Empty input returns an empty DataFrame.

    Up to `max_broadcast_words` of the most frequent words are broadcast for a map-side lookup. This
    keeps hot keys out of the shuffle join that fetches the counts of all other words.
    """
    frequent_words = _most_frequent_words(model.word_counts, max_broadcast_words)
    scorer_bc = broadcast_model(
        documents.sparkSession, HeadScorer(model, frequent_words)
    )
    partial_scores = block_udf(
        lambda texts: scorer_bc.value.score(texts), _PARTIAL_SCORES_SCHEMA
    )(F.expr(TEXT))
    scored_df = checkpoint(
        documents.select("doc_id", partial_scores.alias("partial")).selectExpr(
            "monotonically_increasing_id() AS row_id", "doc_id", "partial.*"
        )
    )
    rare_words_df = scored_df.selectExpr("row_id", "explode(rare) AS word")
    rare_totals_df = (
        Lookup(model.word_counts, ("word",), may_broadcast=False)
        .join(rare_words_df)
        .groupBy("row_id")
        .agg(
            *aliased_columns(
                rare_known="count(*)", rare_log_counts="sum(log10(count + 1))"
            )
        )
    )
    log_counts_expr = (
        f"log_counts + coalesce(rare_log_counts, 0) + log10({model.n_documents + 1})"
    )
    log_total_expr = f"log10({model.n_tokens + model.n_distinct + 1})"
    return scored_df.join(rare_totals_df, "row_id", "left").selectExpr(
        "doc_id",
        "n_words + 1 AS n_tokens",
        f"n_known + coalesce(rare_known, 0) + {int(model.n_documents > 0)} AS n_known",
        f"{log_counts_expr} - (n_words + 1) * {log_total_expr} AS base_score",
        "score",
    )


class HeadScorer:
    """Map-side scorer that computes lattice likelihoods and looks up counts of frequent words."""

    def __init__(self, model: LanguageModel, frequent_words: pa.Table):
        self._vocabulary = model.vocabulary
        self._log_weights = model.log_weights
        self._log_end = model.log_end
        self._head = StringTable(frequent_words["word"].combine_chunks())
        # Append a sentinel so that a lookup miss (index -1) gets a count of zero.
        self._head_counts = np.append(frequent_words["count"].to_numpy(), 0)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's partial scores and the rare words that still need a count lookup."""
        words = split_words(texts)
        head_indices = self._head.find(words.distinct)
        is_rare = head_indices < 0
        log_likelihoods = np.empty(len(head_indices))
        log_likelihoods[~is_rare] = self._head_likelihoods[head_indices[~is_rare]]
        log_likelihoods[is_rare] = self._likelihoods(words.distinct.filter(is_rare))
        rare_words = words.distinct.take(words.codes[is_rare[words.codes]]).cast(
            pa.binary()
        )
        rare_offsets = np.cumulative_sum(
            words.total(is_rare), dtype=np.int32, include_initial=True
        )
        columns = {
            "n_words": np.diff(words.bounds),
            "n_known": words.total(~is_rare),
            "log_counts": words.total(np.log10(self._head_counts[head_indices] + 1)),
            "score": (words.total(log_likelihoods) + self._log_end) / math.log(10),
            "rare": pa.ListArray.from_arrays(rare_offsets, rare_words),
        }
        return pa.record_batch(columns).to_struct_array()

    @cached_property
    def _head_likelihoods(self) -> np.ndarray:
        return self._likelihoods(self._head.strings)

    def _likelihoods(self, words: pa.Array) -> np.ndarray:
        blocks = iter_block_slices(words, _LATTICE_BYTES)
        lattices = (Lattices(words[block], self._vocabulary) for block in blocks)
        return np.concatenate(
            [lattice.log_likelihoods(self._log_weights) for lattice in lattices]
        )


def split_words(texts: pa.Array) -> PreTokens:
    """Lowercase the texts and split them into words on ASCII whitespace."""
    # Rebase the offsets: a sliced block's may not start at zero, which `ascii_lower` mishandles.
    lowercased = pc.ascii_lower(
        from_byte_buffer(*to_byte_buffer(texts)).view(pa.large_string())
    )
    parts = pc.ascii_split_whitespace(lowercased)
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    words = parts.flatten().filter(is_word).view(pa.large_binary()).dictionary_encode()
    words_per_text = sum_segments(is_word, parts.offsets.to_numpy())
    offsets = np.cumulative_sum(words_per_text, include_initial=True)
    return PreTokens(words.dictionary, words.indices.to_numpy(), offsets)


def _count_words(documents: DataFrame) -> DataFrame:
    """Return the `count` of each `word`, pre-aggregating per block and task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(batch["text"]):
                words = split_words(batch["text"][block])
                distinct_words = words.distinct.cast(pa.binary())
                yield pa.record_batch(
                    {"word": distinct_words, "count": words.frequencies()}
                )

    texts_df = documents.selectExpr(f"binary({TEXT}) AS text")
    partial_counts_df = texts_df.mapInArrow(count_partition, "word binary, count long")
    return partial_counts_df.groupBy("word").agg(*aliased_columns(count="sum(count)"))


def _expected_piece_counts(
    word_counts: DataFrame,
    vocabulary_bc: Broadcast[PieceVocabulary],
    log_weights: np.ndarray,
) -> np.ndarray:
    """Compute expected piece counts over the corpus (E-step), collecting one value per piece."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(log_weights))
        for batch in batches:
            for block in iter_block_slices(batch["word"], _LATTICE_BYTES):
                lattices = Lattices(batch["word"][block], vocabulary_bc.value)
                counts += lattices.expected_counts(
                    log_weights, batch["count"][block].to_numpy()
                )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    partial_counts_df = word_counts.mapInArrow(
        compute_partial_counts, "piece long, uses double"
    )
    totals = (
        partial_counts_df.groupBy("piece")
        .agg(*aliased_columns(uses="sum(uses)"))
        .toArrow()
    )
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(log_weights)
    )


def _most_frequent_words(word_counts: DataFrame, max_words: int) -> pa.Table:
    """Return up to `max_words` of the most frequent words that fit in `MAX_KEY_BYTES`.

    The frequency cutoff comes from a histogram of under 200 rows, which avoids a global sort.
    """
    short_words_df = word_counts.filter(f"octet_length(word) <= {MAX_KEY_BYTES}")
    binned_df = short_words_df.selectExpr("*", "floor(4 * log2(count)) AS level")
    cutoff_level, remaining_capacity = -1, max_words
    for level, num_words in sorted(
        binned_df.groupBy("level").count().collect(), reverse=True
    ):
        remaining_capacity -= num_words
        if remaining_capacity < 0:
            cutoff_level = level
            break
    return binned_df.filter(f"level > {cutoff_level}").drop("level").toArrow()
