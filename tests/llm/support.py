"""Small test corpora and helpers. All texts, including the malformed ones, are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "  Two  spaces,   three.\n\n Tabs\tand CRLF\r\n ",
    "It's they'RE 12,345.6!? e.g. a.b,c;d:e x².",
    "É é ß İ ΟΔΟΣ. ﬁ 日本語 🙂🙂 \U0010ffff",
    "no\xa0 break  em \x85 next　 wide \x1c \x00 nul",
    "▁ sign▁ ▁▁ x",
    "<s> </s><unk> <|endoftext|> x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|>.",
    "ab" * 3000,
    " " * 300 + "x",
]

# Names that collide with temporary or output columns, plus some that require quoting.
COLLIDING_COLUMNS = (
    "row_key ROW_KEY_ _salt _place count key whole size part position positions dropped lines at "
    "words guess stays round_trip bytes_before fingerprint component_id cell block lane item_id "
    "n_tokens n_bytes n_lines n_dropped n_words n_hit spans item_ids contaminated ids decoded "
    "lang_pred score rejected held_out start shard slot a.b c`d"
).split()

tricky_texts = strategies.lists(
    strategies.sampled_from([*"aZé1 \n\t.,'s\xa0▁ ́", "  ", "<|endoftext|>", "the"])
    | strategies.characters(codec="utf-8")
).map("".join)

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def random_text(
    seed: int, num_words: int, syllables: str = "th er on an re he in ed nd ha"
) -> str:
    """Generate a text of `num_words` words, each made of one to four random syllables."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_documents(long_words: int = 50_000) -> list[Document]:
    """Return documents with edge-case and very long texts, null or duplicate IDs, and duplicate rows."""
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, long_words),
        *(random_text(seed, 60) for seed in range(1, 6)),
    ]
    id_edge_cases = [
        (None, random_text(7, 30)),
        (None, random_text(8, 30)),
        (None, None),
        (4, random_text(9, 30)),
    ]
    return [
        *enumerate(texts),
        *id_edge_cases,
        (5, texts[5]),
        (-(2**63), "lowest"),
        (2**63 - 1, "highest"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text` and extra string columns in up to three partitions."""
    types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        **dict.fromkeys(extra_columns, pa.string()),
    }
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return spark.createDataFrame(table).coalesce(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add every column in `COLLIDING_COLUMNS` with the sentinel value 'mine'."""
    escaped_names = (name.replace("`", "``") for name in COLLIDING_COLUMNS)
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in escaped_names))


def assert_colliding_columns_preserved(
    result_df: DataFrame, overwritten: Iterable[str] = ()
) -> None:
    """Assert that each colliding column appears once and exactly the `overwritten` ones changed."""
    table = result_df.toArrow()
    assert all(table.column_names.count(name) == 1 for name in COLLIDING_COLUMNS)
    changed = {
        name
        for name in COLLIDING_COLUMNS
        if table[name].to_pylist() != ["mine"] * len(table)
    }
    assert changed == set(overwritten)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
