"""Test winnowing-based decontamination against a brute-force sliding-window search."""

import random
import re
from collections import defaultdict

import pytest

from chalkmart.llm.decontamination import (
    drop_contaminated,
    mark_contamination,
    find_matching_spans,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents_df,
    lower_ascii,
    edge_case_documents,
    get_executed_plan,
    random_text,
    with_colliding_columns,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, collect_rows, settings

NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def split_alphanumeric_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def brute_force_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_alphanumeric_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    for doc_id, text in rows:
        words = split_alphanumeric_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + width]):
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        ), bool(matched_positions)


def test_flags_ten_word_overlap_but_not_nine(spark):
    words = NUMBER_WORDS.split()
    rows = [
        (1, f"So: {'-'.join(words[1:11]).upper()}! and {NUMBER_WORDS}"),
        (2, " ".join([*words[:9], "x", *words[9:]])),
        (3, "a SHORT_item; É"),
        (4, "a short item é"),
        (5, None),
    ]
    benchmark_df = make_benchmark_df(
        spark, [(10, NUMBER_WORDS), (9, "Short item É"), (8, "..."), (7, None)]
    )
    marked_df = mark_contamination(make_documents_df(spark, rows), benchmark_df)
    columns = ("doc_id", "n_words", "n_hit", "spans.start", "spans.stop", "item_ids")
    assert collect_rows(marked_df, *columns) == [
        (1, 24, 22, [1, 12], [11, 24], [10]),
        (2, 13, 0, [], [], []),
        (3, 4, 3, [1], [4], [9]),
        (4, 4, 0, [], [], []),
        (5, 0, 0, [], [], []),
    ]


@pytest.mark.parametrize(
    ("gram", "plan"), [(5, {}), (5, LARGE_DATA_CONF), (2, {}), (10, {})]
)
def test_small_vocabulary_texts_match_brute_force(spark, gram, plan):
    rng = random.Random(gram)

    def random_words(n_words, letters="aab"):
        return " ".join(rng.choices(letters, k=n_words))

    items = [(length, random_words(length, "abcd")) for length in range(4, 10)]
    items += [(20 + n % 5, random_words(rng.randint(10, 25))) for n in range(8)]
    items += [
        (None, random_words(12)),
        (30, "a " * 40),
        (31, "日本語"),
        (32, "d d c"),
        (33, random_text(0, 40)),
    ]
    rows = [
        (100 + n, random_words(n % 61, rng.choice(["aab", "abcd"]))) for n in range(300)
    ]
    rows += [*edge_case_documents(), *rows[:10], (None, rows[3][1]), (99, "a " * 5000)]
    with settings(spark, plan):
        marked_df = mark_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, items), gram=gram
        )
        actual = collect_rows(
            marked_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
    assert_same_rows(actual, brute_force_contamination(rows, items))


def test_preserves_clean_rows_and_their_columns(spark):
    documents_df = with_colliding_columns(
        make_documents_df(
            spark, [(1, NUMBER_WORDS), (1, "clean"), (2, None), (2, None)]
        )
    )
    benchmark_df = make_benchmark_df(spark, [(1, NUMBER_WORDS)]).selectExpr(
        "*", "'mine' AS words", "'mine' AS at"
    )
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert collect_rows(clean_df, "doc_id", "text") == [
        (1, "clean"),
        (2, None),
        (2, None),
    ]
    assert_colliding_columns_preserved(clean_df)
    output_columns = ("n_words", "n_hit", "spans", "item_ids", "contaminated")
    assert_colliding_columns_preserved(
        mark_contamination(documents_df, benchmark_df), output_columns
    )


def test_plan_splits_text_once_without_python_udfs_or_cross_joins(spark):
    documents_df = spark.range(5).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_executed_plan(
        find_matching_spans(
            documents_df, make_benchmark_df(spark, [(1, NUMBER_WORDS), (2, "a")]), 10, 5
        )
    )
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan)


def test_empty_inputs_flag_no_contamination(spark):
    rows = [(1, NUMBER_WORDS)]
    result_df = mark_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    )
    assert collect_rows(result_df, "n_words", "n_hit", "contaminated") == [
        (12, 0, False)
    ]
    assert (
        mark_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
