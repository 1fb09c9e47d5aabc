"""End-to-end pipeline tests on a synthetic corpus that exercises every filtering stage."""

from hashlib import sha256

import pytest
from pyspark import TaskContext

from corpus_pipeline import STAGES, run
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents_df,
    edge_case_documents,
    random_text,
    with_colliding_columns,
)
from tests.support import collect_rows

OTHER_LANGUAGE_SYLLABLES = "sch ein keit ung be ge ch ä ver en"
FOOTER = random_text(500, 12)
QUESTION = random_text(501, 14)
TEXTS = {
    **{doc_id: random_text(doc_id, 150) for doc_id in range(10)},
    **{doc_id: f"{random_text(doc_id, 150)}\n{FOOTER}" for doc_id in range(10, 15)},
    20: random_text(0, 150).upper(),
    21: f"{random_text(21, 80)} {QUESTION} {random_text(22, 80)}",
    22: "1234 5678",
    23: None,
}
OTHER_LANGUAGE_TEXTS = {
    doc_id: random_text(doc_id, 150, OTHER_LANGUAGE_SYLLABLES)
    for doc_id in range(30, 40)
}
ROWS = [
    *((*row, "aa") for row in TEXTS.items()),
    *((*row, "bb") for row in OTHER_LANGUAGE_TEXTS.items()),
]


def make_corpus_df(spark, rows):
    return make_documents_df(spark, rows, "lang").selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = make_documents_df(spark, [(1, QUESTION)]).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_all_filters_and_preserves_clean_documents(spark, data_dir):
    make_corpus_df(spark, ROWS).write.parquet(f"{data_dir}/documents.parquet")
    expected_texts = (
        {doc_id: random_text(doc_id, 150) for doc_id in range(14)}
        | {14: TEXTS[14]}
        | OTHER_LANGUAGE_TEXTS
    )
    expected = [
        (doc_id, sha256(text.encode()).hexdigest())
        for doc_id, text in expected_texts.items()
    ]
    assert collect_rows(run(spark, data_dir), "doc_id", "decoded_sha256") == expected


def test_stages_preserve_columns_with_edge_cases_and_task_retries(spark, data_dir):
    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made up for the test: the executor is lost")
        yield from batches

    rows = [*ROWS, *ROWS[:3], *((*row, None) for row in edge_case_documents())]
    docs_df = with_colliding_columns(make_corpus_df(spark, rows))
    for name, stage in STAGES[:-1]:
        base_df = docs_df.select("doc_id", "text", "lang", "n_chars")
        flaky_df = with_colliding_columns(
            base_df.mapInArrow(fail_first_attempt, base_df.schema)
        )
        stage(spark, flaky_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.dtypes == flaky_df.dtypes
        assert docs_df.filter("n_chars <> length(text)").isEmpty()
        assert_colliding_columns_preserved(docs_df)
    assert (
        STAGES[-1][1](spark, docs_df, data_dir).count()
        == docs_df.distinct().count()
        > 25
    )


def test_empty_input_returns_no_rows(spark, data_dir):
    make_corpus_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert run(spark, data_dir).collect() == []
