"""Similarity self-join of 64-bit fingerprints by Hamming distance, using per-segment popcounts.

Each fingerprint is mapped to a point whose coordinates are the popcounts of its segments. Flipping
a bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound
on the Hamming distance between their fingerprints. The join therefore finds candidate pairs on a
grid and computes the exact Hamming distance only for those.

A single grid over all axes would have too many neighbouring cells to probe, so the axes are split
into groups. Points within distance d differ in at most d groups, so they share a cell in at least
one of the grids that omit d groups. There are no false negatives.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chalkmart.llm.workers import ship_library
from chalkmart.operators.lookup import Lookup
from chalkmart.sources.folders import checkpoint


def hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    cell_size: int = 1024,
) -> DataFrame:
    """Return edges (`a`, `b`) that transitively connect all pairs within `max_distance` bits.

    `fingerprints` must be checkpointed and unique on the bigint column `fingerprint`. Tasks emit
    spanning trees rather than all pairs, which gives the same connected components and keeps the
    edge count linear in the size of a dense cluster.

    Narrow segments are the most selective. The grids are sized so that a point is expected to share
    its cell with at most `cell_size` others. Neither parameter affects the connected components.
    """
    if segment_bits not in (1, 2, 4, 8) or not 0 <= max_distance < 64 // segment_bits:
        raise ValueError(
            "segments have 1, 2, 4 or 8 bits, and must outnumber the distance"
        )
    masks = grid_masks(fingerprints.count(), max_distance, segment_bits, cell_size)
    mask_literals = ", ".join(f"{np.uint64(mask).view(np.int64)}L" for mask in masks)
    points_df = (
        fingerprints.selectExpr(
            "fingerprint", f"{_grid_point('fingerprint', segment_bits)} AS point"
        )
        .selectExpr("*", f"posexplode(array({mask_literals})) AS (grid, axes)")
        .selectExpr("fingerprint", "point", "xxhash64(grid, point & axes) AS cell")
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_cell(batches):
            yield _spanning_edges(batch, max_distance)

    ship_library(fingerprints.sparkSession)
    partitioned_df = _split_skewed_cells(points_df, 2 * cell_size).repartition("cell")
    return partitioned_df.sortWithinPartitions("cell").mapInArrow(
        find_edges, "a long, b long"
    )


def grid_masks(
    num_points: int, max_distance: int, segment_bits: int, cell_size: int
) -> list[int]:
    """Return the fewest grids that satisfy `cell_size`, each as a bitmask of its axis segments."""
    num_segments = 64 // segment_bits
    collision_probability = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    for num_groups in range(max_distance + 1, num_segments + 1):
        num_axes = num_segments * (num_groups - max_distance) / num_groups
        if num_points * collision_probability**num_axes <= cell_size:
            break
    segment_masks = [
        (2**segment_bits - 1) << start for start in range(0, 64, segment_bits)
    ]
    group_masks = [sum(segment_masks[group::num_groups]) for group in range(num_groups)]
    return [
        sum(subset) for subset in combinations(group_masks, num_groups - max_distance)
    ]


def _grid_point(fingerprint_col: str, segment_bits: int) -> str:
    """Build a SQL expression that replaces each segment of a bigint with its popcount in unary.

    With this encoding, the Manhattan distance between two points is the popcount of their XOR.
    """
    segment_template = (
        f"shiftrightunsigned({fingerprint_col}, {{0}}) & {2**segment_bits - 1}"
    )
    unary_template = (
        f"shiftleft(shiftleft(1L, bit_count({segment_template})) - 1, {{0}})"
    )
    return " | ".join(
        unary_template.format(start) for start in range(0, 64, segment_bits)
    )


def _split_skewed_cells(points_df: DataFrame, tile_size: int) -> DataFrame:
    """Hash the points of each skewed cell into tiles and create one cell per pair of tiles."""
    skewed_counts_df = (
        points_df.groupBy("cell").count().filter(f"count > {2 * tile_size}")
    )
    skewed_df = checkpoint(
        skewed_counts_df.selectExpr("cell", f"int(ceil(count / {tile_size})) AS tiles")
    )
    other_tile_expr = "(tile + step) % tiles"
    pair_hash_expr = f"xxhash64(cell, least(tile, {other_tile_expr}), greatest(tile, {other_tile_expr}))"
    return (
        Lookup(skewed_df, ("cell",))
        .join(points_df, "left")
        .selectExpr("*", "pmod(xxhash64(fingerprint), tiles) AS tile")
        .selectExpr("*", "explode_outer(sequence(1, tiles - 1)) AS step")
        .selectExpr(
            f"IF(tiles IS NULL, cell, {pair_hash_expr}) AS cell", "fingerprint", "point"
        )
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by cell so that no cell spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        cells = combined["cell"].to_numpy()
        last_cell_start = np.searchsorted(cells, cells[-1])
        pending = [combined[last_cell_start:]]
        yield combined[:last_cell_start]
    yield from pending


def _spanning_edges(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Run union-find on the matches in each cell and return one edge per non-root point."""
    cells = batch["cell"].to_numpy()
    points = batch["point"].to_numpy().view(np.uint64)
    bits = batch["fingerprint"].to_numpy().view(np.uint64)
    indices = np.arange(len(cells))
    remaining_in_cell = np.searchsorted(cells, cells, side="right") - indices - 1
    roots, left = indices.copy(), indices
    for offset in range(1, remaining_in_cell.max(initial=0) + 1):
        left = left[remaining_in_cell[left] >= offset]
        candidates = left[
            np.bitwise_count(points[left] ^ points[offset:][left]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[offset:][candidates])
            <= max_distance
        ]
        roots = _merge_trees(roots, matches, matches + offset)
    is_non_root = roots != indices
    nodes = batch["fingerprint"]
    return pa.record_batch(
        {"a": nodes.take(roots[is_non_root]), "b": nodes.filter(is_non_root)}
    )


def _merge_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
