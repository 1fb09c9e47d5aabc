"""Detect benchmark contamination in documents by winnowing, using only Spark built-in functions.

Winnowing selects the k-gram with the minimum hash in each sliding window (Schleimer, Wilkerson and
Aiken, SIGMOD 2003). The winnowing window equals the match window, so a document that contains a
window of a benchmark item selects the same k-gram from it as the item. The two sides are joined on
these fingerprints, and each match is extended word by word in both directions. No window is missed,
and hash collisions cannot cause false matches.

Words are runs of digits, a-z and non-ASCII characters, after A-Z is lowercased.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkmart.functions.expressions import aliased_columns, struct_of
from chalkmart.llm.expressions import (
    ROW_KEY,
    TEXT,
    join_on_row_key,
    let,
    lower_ascii,
    with_expressions,
)
from chalkmart.operators.lookup import Lookup
from chalkmart.sources.folders import checkpoint

_WORD = r"r'[0-9A-Za-z\P{ASCII}]+'"
_WORDS = f"regexp_extract_all({lower_ascii(TEXT)}, {_WORD}, 0)"
_BITMAP_FILTER_ROWS = 2**21


def mark_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Add or replace `n_words`, `spans`, `n_hit`, `item_ids` and `contaminated`.

    `benchmark` has `item_id` and `text`. A window is any `window` consecutive words of an item, or
    the entire item if it is shorter. `spans` holds the maximal word ranges covered by matching
    windows, as a zero-based `start` and exclusive `stop`. `n_hit` counts the words in those spans,
    and `item_ids` is the sorted list of matching items. `gram` affects only performance.

    Null or empty text has no words, in either input. Items with a null id contribute to spans but
    are omitted from `item_ids`; duplicate item ids are listed once. Documents with null or
    duplicate ids are each evaluated on their own full text, regardless of length. An empty
    benchmark flags nothing, and empty `documents` gives empty output. Other columns pass through.
    """
    grouped = find_matching_spans(documents, benchmark, window, gram).groupBy("row_key")
    matches_df = grouped.agg(
        *aliased_columns(
            hits="collect_set(struct(start, stop))",
            item_ids="sort_array(collect_set(item_id))",
        )
    )
    spans_df = checkpoint(
        matches_df.selectExpr("row_key", f"{_merge_spans('hits')} AS spans", "item_ids")
    )
    spans = "coalesce(spans, array())"
    word_counts_df = with_expressions(
        documents, n_words=f"bigint(regexp_count({TEXT}, {_WORD}))"
    )
    return with_expressions(
        join_on_row_key(word_counts_df, spans_df),
        spans=spans,
        n_hit=f"aggregate({spans}, 0L, (words, span) -> words + span.stop - span.start)",
        item_ids="coalesce(item_ids, array())",
        contaminated="spans IS NOT NULL",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop the rows that `mark_contamination` would flag, leaving all columns unchanged."""
    # Give all items the same id so that shared passages are deduplicated before the join.
    single_id_df = benchmark.selectExpr("0 AS item_id", "text")
    contaminated_df = (
        find_matching_spans(documents, single_id_df, window, gram)
        .select("row_key")
        .distinct()
    )
    return join_on_row_key(documents, checkpoint(contaminated_df), "left_anti")


def find_matching_spans(
    documents: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return word spans (`row_key`, `item_id`, `start`, `stop`) covering every matching window."""
    if not 1 <= gram <= window:
        raise ValueError("a k-gram has at least one word, and no more than a window")
    items_df = (
        benchmark.selectExpr("item_id", f"{_WORDS} AS words")
        .selectExpr("*", f"least(size(words), {window}) AS needed")
        .filter("needed > 0")
    )
    # Find the minimum window length for each k in use. This collects at most `window` rows.
    lengths = [
        row.needed for row in items_df.select("needed").distinct().collect()
    ] or [window]
    min_window_by_k = {
        min(length, gram): length for length in sorted(lengths, reverse=True)
    }
    context_size = window - gram
    item_grams_df = _winnow(items_df, min_window_by_k).filter(
        f"k = least(needed, {gram})"
    )
    columns = (
        "fingerprint",
        "item_id",
        "needed",
        "lead AS item_lead",
        "around AS item_around",
    )
    index_df = checkpoint(
        _with_context(item_grams_df, context_size).selectExpr(*columns).distinct()
    )
    words_df = documents.selectExpr(f"{ROW_KEY} AS row_key", f"{_WORDS} AS words")
    candidates_df = _with_context(
        _prefilter_fingerprints(_winnow(words_df, min_window_by_k), index_df),
        context_size,
    )
    lookup = Lookup(index_df, ("fingerprint",))
    # Checkpoint before a shuffle join, which scans its input an extra time to detect skewed keys.
    matches_df = lookup.join(
        candidates_df if lookup.is_small else checkpoint(candidates_df)
    )
    start = f"at - {_count_matching_words(range(-1, -context_size - 1, -1))} AS start"
    stop = f"at + {_count_matching_words(range(window))} AS stop"
    spans_df = matches_df.selectExpr("row_key", "item_id", "needed", start, stop)
    return spans_df.filter("stop - start >= needed").drop("needed")


def _winnow(words_df: DataFrame, min_window_by_k: Mapping[int, int]) -> DataFrame:
    """Return one row per selected k-gram of `words`, with `k`, position `at` and `fingerprint`.

    For a given k, a shorter window selects a superset of the k-grams that a longer one selects.
    """
    schemes = (
        struct_of(k=str(k), places=_winnow_positions(k, window))
        for k, window in min_window_by_k.items()
    )
    return (
        words_df.selectExpr("*", f"array({', '.join(schemes)}) AS schemes")
        # Use outer generators; otherwise Spark evaluates the array again to check if it is empty.
        .selectExpr("* EXCEPT (schemes)", "inline_outer(schemes)")
        .selectExpr("* EXCEPT (places)", "explode_outer(places) AS at")
        .filter("at IS NOT NULL")
        .selectExpr("*", "xxhash64(slice(words, at + 1, k)) AS fingerprint")
    )


def _winnow_positions(k: int, window: int) -> str:
    """Return the position of the minimum-hash k-gram in each window, taking the leftmost on ties.

    Hash and position are packed into one bigint, so the position can be read from the minimum.
    """
    words = ", ".join(f"words[i + {offset}]" for offset in range(k))
    ranks = f"transform(sequence(0, size(words) - {k}), i -> shiftleft(xxhash64({words}), 32) | i)"
    window_ranks = [f"ranks[i + {offset}]" for offset in range(window - k + 1)]
    starts = f"sequence(0, size(words) - {window})"
    min_positions = f"array_distinct(transform({starts}, i -> int(least({', '.join(window_ranks)}) & {2**31 - 1})))"
    positions = let("ranks", ranks, min_positions) if window > k else starts
    return f"IF(size(words) >= {window}, {positions}, NULL)"


def _prefilter_fingerprints(
    fingerprints_df: DataFrame, index_df: DataFrame
) -> DataFrame:
    """Drop most fingerprints absent from the benchmark index, using a bounded-size bitmap."""
    bucket = f"(shiftright(fingerprint, 6) & {_BITMAP_FILTER_ROWS - 1})"
    bit_mask = "shiftleft(1L, int(fingerprint & 63))"
    bitmap_df = index_df.groupBy(*aliased_columns(sieve_row=bucket)).agg(
        *aliased_columns(bits=f"bit_or({bit_mask})")
    )
    is_set = F.expr(f"sieve_row = {bucket} AND bits & {bit_mask} <> 0")
    return fingerprints_df.join(F.broadcast(bitmap_df), is_set, "left_semi")


def _with_context(fingerprints_df: DataFrame, context_size: int) -> DataFrame:
    """Replace `words` with the k-gram plus its context (`around`) and its offset there (`lead`)."""
    left_size = f"least(at, {context_size})"
    context = f"slice(words, at - {left_size} + 1, {left_size} + k + {context_size})"
    return fingerprints_df.selectExpr(
        "* EXCEPT (words)", f"{left_size} AS lead", f"{context} AS around"
    )


def _count_matching_words(offsets: range) -> str:
    """Count consecutive document and item words that match at `offsets` from the k-gram start."""
    mismatch = (
        "(get(around, lead + {0}) = get(item_around, item_lead + {0})) IS NOT TRUE"
    )
    cases = [
        f"WHEN {mismatch.format(offset)} THEN {count}"
        for count, offset in enumerate(offsets)
    ]
    return f"CASE {' '.join(cases)} ELSE {len(offsets)} END" if cases else "0"


def _merge_spans(spans: str) -> str:
    """Merge overlapping or adjacent spans, sorting starts and stops separately to find gaps."""
    starts = "filter(starts, (start, i) -> i = 0 OR start > stops[i - 1])"
    stops = "filter(stops, (stop, i) -> i = size(stops) - 1 OR stop < starts[i + 1])"
    zipped = f"zip_with({starts}, {stops}, (start, stop) -> struct(start AS start, stop AS stop))"
    with_stops = let("stops", f"sort_array({spans}.stop)", zipped)
    return let("starts", f"sort_array({spans}.start)", with_stops)
