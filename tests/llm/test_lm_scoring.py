"""Test lattice sums against exhaustive segmentation, and the unigram baseline against its formula."""

import math
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from chalkmart.llm.lattice import Lattices, PieceVocabulary
from chalkmart.llm.lm_scoring import LanguageModel, score_documents, split_words
from chalkmart.llm.tokenizer_files import tokenizer_path
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    random_text,
    with_colliding_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_rows

END_TOKEN = "\n"
TRAINING_ROWS = [
    *((seed, random_text(seed, 80)) for seed in range(50)),
    (1, None),
    (1, None),
    (None, "É A a"),
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(spark, path):
    return LanguageModel.fit(
        with_colliding_columns(make_documents_df(spark, TRAINING_ROWS)), path
    )


def segmentations(word, piece_ids):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in piece_ids:
            yield from (
                [piece_ids[word[:end]], *rest]
                for rest in segmentations(word[end:], piece_ids)
            )


def reference_scores(rows, training_rows, model):
    counts = Counter(
        token for _, text in training_rows for token in [*words_of(text), END_TOKEN]
    )
    smoothed_total = counts.total() + len(counts) + 1
    log_weights = dict(zip(model.vocabulary.pieces, model.log_weights))

    @cache
    def log_likelihood(word):
        log_forward = [0.0]
        for end in range(1, len(word) + 1):
            starts = (
                start
                for start in range(max(end - 48, 0), end)
                if word[start:end] in log_weights
            )
            log_forward.append(
                np.logaddexp.reduce(
                    [
                        log_forward[start] + log_weights[word[start:end]]
                        for start in starts
                    ]
                )
            )
        return log_forward[-1]

    for doc_id, text in rows:
        tokens = [*words_of(text), END_TOKEN]
        baseline_score = math.fsum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        score = (
            math.fsum(log_likelihood(f" {word}".encode()) for word in tokens[:-1])
            + model.log_end
        )
        n_known = sum(token in counts for token in tokens)
        yield doc_id, len(tokens), n_known, baseline_score, score / math.log(10)


def test_split_words_respects_array_slice_offset():
    words = split_words(pa.array([b"not these", b" Aa\tb\x0b", b"", b"AA"])[1:])
    assert words.distinct.take(words.codes).to_pylist() == [b"aa", b"b", b"aa"]
    assert words.bounds.tolist() == [0, 2, 2, 3]


@pytest.mark.parametrize("band_places", [1, 5, 2**16])
def test_forward_backward_sums_over_all_segmentations(path, band_places):
    vocabulary = PieceVocabulary(path)
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces)}
    words = ["a", "interesting", "éß", "🙂", "x\x00"]
    counts = np.array([3, 1, 2, 5, 1])
    likelihoods = []
    expected_counts = np.zeros(len(piece_ids))
    for word, count in zip(words, counts):
        word_segmentations = list(segmentations(f" {word}".encode(), piece_ids))
        weights = [
            vocabulary.probabilities[segmentation].prod()
            for segmentation in word_segmentations
        ]
        likelihoods.append(sum(weights))
        for segmentation, weight in zip(word_segmentations, weights):
            np.add.at(expected_counts, segmentation, count * weight / likelihoods[-1])
    lattices = Lattices(pa.array(words), vocabulary, band_places)
    log_weights = np.log(vocabulary.probabilities)
    np.testing.assert_allclose(
        lattices.log_likelihoods(log_weights), np.log(likelihoods)
    )
    np.testing.assert_allclose(
        lattices.expected_counts(log_weights, counts), expected_counts
    )


@pytest.mark.parametrize("head_size", [0, 40, 2**18])
def test_edge_cases_match_reference_for_any_broadcast_size(spark, model, head_size):
    rows = edge_case_documents()
    scores_df = score_documents(
        with_colliding_columns(make_documents_df(spark, rows)), model, head_size
    )
    assert_same_rows(
        collect_rows(scores_df), reference_scores(rows, TRAINING_ROWS, model)
    )


def test_piece_and_end_token_probabilities_sum_to_one(model):
    assert np.exp(model.log_weights).sum() + math.exp(model.log_end) == pytest.approx(1)


def test_fitting_favours_in_domain_held_out_text(spark, model, path):
    unfitted_model = LanguageModel.fit(
        make_documents_df(spark, TRAINING_ROWS), path, passes=0
    )
    held_out_df = make_documents_df(
        spark,
        [(1, random_text(999, 200)), (2, random_text(999, 200, "mu vo ki ly qua zz"))],
    )
    (in_domain, out_of_domain), (in_domain_before, out_of_domain_before) = (
        collect_rows(score_documents(held_out_df, lm), "doc_id", "score")
        for lm in (model, unfitted_model)
    )
    assert in_domain > in_domain_before and out_of_domain < out_of_domain_before


def test_empty_training_set_leaves_all_tokens_out_of_vocabulary(spark, path):
    empty_df = make_documents_df(spark, [])
    model = LanguageModel.fit(empty_df, path)
    rows = [(1, "two words"), (2, None)]
    scores = collect_rows(score_documents(make_documents_df(spark, rows), model))
    assert [row[:4] for row in scores] == [(1, 3, 0, 0.0), (2, 1, 0, 0.0)]
    assert_same_rows(scores, reference_scores(rows, [], model))
    assert score_documents(empty_df, model).collect() == []
