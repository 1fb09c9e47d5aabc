"""Test line deduplication against a brute-force reference and hand-computed cases."""

import random
from collections import defaultdict

import pytest

from chalkmart.llm.line_dedup import drop_shared_lines
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents_df,
    lower_ascii,
    edge_case_documents,
    random_text,
    with_colliding_columns,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, collect_rows, settings

FOOTER = "A footer of exactly forty letters: éééé."
COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force_line_dedup(rows):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add((doc_id is not None, doc_id))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 40
            or len(doc_ids_by_line[normalize(line)]) < 5
            or max(doc_ids_by_line[normalize(line)])[1] == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_keeps_shared_line_only_in_document_with_max_id(spark):
    rows = [
        (1, f"one\n{FOOTER}\n\nend\n"),
        (2, f"\x0b {FOOTER.replace('footer', 'FOOTER')}\t\x0c\r"),
        (3, f"{FOOTER}\n{FOOTER}\nthree"),
        (4, f"four\n{FOOTER}"),
        (9, f"{FOOTER}\n{FOOTER}"),
        (10, FOOTER.replace("é", "É")),
        (11, None),
    ]
    assert collect_rows(
        drop_shared_lines(make_documents_df(spark, rows), report=True), *COLUMNS
    ) == [
        (1, "one\n\nend\n", 5, 1),
        (2, "", 1, 1),
        (3, "three", 3, 2),
        (4, "four", 2, 1),
        (*rows[4], 2, 0),
        (*rows[5], 1, 0),
        (11, None, 1, 0),
    ]


def test_keeps_lines_just_below_length_or_document_count_threshold(spark):
    short_line_rows = [(doc_id, FOOTER[:39]) for doc_id in range(9)]
    infrequent_line_rows = [
        (doc_id, f"{FOOTER}\n{FOOTER}") for doc_id in (20, 21, 22, 23, 23)
    ]
    rows = [*short_line_rows, *infrequent_line_rows]
    assert collect_rows(drop_shared_lines(make_documents_df(spark, rows))) == rows


@pytest.mark.parametrize("plan", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"])
def test_edge_cases_and_skewed_lines_match_brute_force(spark, plan):
    rng = random.Random(0)
    line_pool = [
        *(random_text(seed, rng.randint(4, 12)) for seed in range(300)),
        *[FOOTER] * 100,
        "",
    ]
    random_rows = [
        (rng.choice([None, *range(300)]), "\n".join(rng.choices(line_pool, k=6)))
        for _ in line_pool
    ]
    rows = [
        *edge_case_documents(),
        *random_rows,
        *random_rows[:20],
        (7, "\n".join([FOOTER, "x"] * 30_000)),
    ]
    with settings(spark, plan):
        deduplicated_df = drop_shared_lines(make_documents_df(spark, rows), report=True)
        assert_same_rows(
            collect_rows(deduplicated_df, *COLUMNS), brute_force_line_dedup(rows)
        )


def test_other_columns_pass_through(spark):
    documents_df = with_colliding_columns(
        make_documents_df(spark, [(doc_id, FOOTER) for doc_id in range(5)])
    )
    assert_colliding_columns_preserved(
        drop_shared_lines(documents_df, report=True), ("n_lines", "n_dropped")
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_shared_lines(make_documents_df(spark, [])).collect() == []
