"""A K2-treap (Brisaboa, de Bernardo, Konow and Navarro, 2014): a quadtree over the weighted points of a grid.

Each cell stores its maximum-weight point and passes the rest to its four quadrants, so a cell's weight
is an upper bound for its subtree. Empty cells are not stored. Cells are numbered in level order,
so no pointers are needed: the n-th set bit among the quadrant flags is the n-th cell after the root.
"""

import io
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard

# Cell 0 is a sentinel for all empty cells. It has zero weight and no children.
_ROOT_CELL = 1
# Minimum number of top ranges a search expands per step, to amortise the overhead of NumPy calls.
_RANGES_PER_STEP = 64
# (shift, mask) pairs for Morton encoding. Each step spreads groups of bits apart and clears the bits between them.
_MORTON_SHIFT_MASKS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


@dataclass(frozen=True)
class K2Treap:
    """An array-backed K2-treap over a square grid whose ``side`` is a power of two.

    Attributes:
        quadrants: four flags per cell, in row-major order, marking its non-empty child quadrants.
        maxima: the weight of the point stored in each cell.
        rows, columns: the coordinates of that point, relative to the cell's origin.
    """

    side: int
    quadrants: np.ndarray
    maxima: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_points(
        cls, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
    ) -> "K2Treap":
        """Build a treap from one or more points with distinct coordinates and weights from 0 to 2 ** 31 - 1."""
        height = max(int(max(rows.max(), columns.max())).bit_length(), 1)
        # Sorting by Morton code (Z-order) makes the points of each cell contiguous.
        morton_codes = _spread_bits(rows) << 1 | _spread_bits(columns)
        order = np.argsort(morton_codes)
        morton_codes = morton_codes[order]
        points = weights[order].astype(np.int64) << 32 | order

        quadrants = np.zeros((len(points) + _ROOT_CELL, 4), bool)
        levels = [np.zeros((3, _ROOT_CELL), np.int32)]
        parents = np.zeros(0, np.int64)
        parent_offset = _ROOT_CELL
        for level in range(height, -1, -1):
            point_cells = morton_codes >> 2 * level
            starts = np.flatnonzero(np.diff(point_cells, prepend=-1))
            cells = point_cells[starts]
            max_points = np.maximum.reduceat(points, starts)
            if level < height:
                quadrants[
                    parent_offset + np.searchsorted(parents, cells >> 2), cells & 3
                ] = True
            max_indices = max_points & 0xFFFFFFFF
            offset_mask = (1 << level) - 1
            levels.append(
                np.array(
                    [
                        max_points >> 32,
                        rows[max_indices] & offset_mask,
                        columns[max_indices] & offset_mask,
                    ],
                    np.int32,
                )
            )

            is_remaining = points != np.repeat(
                max_points, np.diff(starts, append=len(points))
            )
            morton_codes = morton_codes[is_remaining]
            points = points[is_remaining]
            parents, parent_offset = cells, parent_offset + len(parents)
        return cls(1 << height, quadrants, *np.concatenate(levels, axis=1))

    def to_bytes(self) -> bytes:
        """Serialise and compress the treap. Weights are delta-encoded against their parent, so most values are small."""
        deltas = self.maxima.copy()
        deltas[_ROOT_CELL + 1 :] = (
            self.maxima[_parent_indices(self.quadrants)] - deltas[_ROOT_CELL + 1 :]
        )
        byte_planes = (
            np.concatenate([deltas, self.rows, self.columns])
            .astype("<i4")
            .view(np.uint8)
            .reshape(-1, 4)
            .T
        )
        with io.BytesIO() as buffer:
            np.savez(
                buffer,
                side=self.side,
                quadrants=np.packbits(self.quadrants),
                planes=byte_planes.copy(),
            )
            return zstandard.compress(buffer.getvalue(), 1)

    @classmethod
    def from_bytes(cls, compressed: bytes) -> "K2Treap":
        """Deserialise a treap written by ``to_bytes``."""
        arrays = np.load(io.BytesIO(zstandard.decompress(compressed)))
        maxima, rows, columns = arrays["planes"].T.copy().view("<i4").reshape(3, -1)
        quadrants = (
            np.unpackbits(arrays["quadrants"], count=4 * len(maxima))
            .view(bool)
            .reshape(-1, 4)
        )
        parents = _parent_indices(quadrants)
        child_maxima = maxima[_ROOT_CELL + 1 :]
        num_decoded = 0
        while num_decoded < len(child_maxima):
            level = slice(
                num_decoded, np.searchsorted(parents, _ROOT_CELL + num_decoded, "right")
            )
            child_maxima[level], num_decoded = (
                maxima[parents[level]] - child_maxima[level],
                level.stop,
            )
        return cls(int(arrays["side"]), quadrants, maxima, rows, columns)

    def best_columns(
        self,
        rows: np.ndarray,
        factors: np.ndarray,
        width: int,
        k: int,
        min_score: int = 1,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` of the first ``width`` columns, and their scores. Ties go to the lower column index.

        A column's score is the sum over ``rows`` of the row's factor times its point's weight, and must be
        at least ``min_score``. The search is best-first branch and bound. A column range has one cell on each
        row's path. Those cells' maxima, plus the partial scores from their ancestors, bound every score in the
        range. Ranges with the highest bounds are split first, on all paths at once, and those that cannot
        reach the top ``k`` are pruned.
        """
        rows, factors = rows[rows < self.side], factors[rows < self.side]
        scores = np.zeros(width + 1, np.int64)
        top_k = np.zeros(0, np.int64)
        starts = np.array([0])
        sides = np.array([self.side])
        cells = np.full((1, len(rows)), _ROOT_CELL)
        pending = starts[:0], sides[:0], cells[:0], scores[:0]
        while len(starts):
            bounds = self._enter(starts, sides, cells, rows, factors, scores)
            top_k = np.concatenate(
                [top_k, starts[(sides == 1) & (scores[starts] >= min_score)]]
            )
            top_k = top_k[np.lexsort((top_k, -scores[top_k]))[:k]]
            if len(top_k) == k:
                min_score = scores[top_k[-1]]

            visited = starts, sides, cells, np.where(sides > 1, bounds, 0)
            starts, sides, cells, bounds = (
                np.concatenate(pair) for pair in zip(pending, visited)
            )
            candidates = np.flatnonzero(bounds >= min_score)
            candidates = candidates[np.argsort(-bounds[candidates])]
            num_near_max = np.count_nonzero(bounds >= bounds.max() // 2)
            selected, deferred = np.split(
                candidates, [max(_RANGES_PER_STEP, num_near_max // 2)]
            )
            pending = (
                starts[deferred],
                sides[deferred],
                cells[deferred],
                bounds[deferred],
            )
            selected = selected[np.argsort(starts[selected])]
            starts, sides, cells = self._halve(
                starts[selected], sides[selected], cells[selected], rows, width
            )
        return top_k, scores[top_k]

    def _enter(self, starts, sides, cells, rows, factors, scores) -> np.ndarray:
        """Add each cell's point to ``scores`` in place if it lies on its path's row. Return each range's upper bound."""
        on_row = np.flatnonzero(
            (self.rows.take(cells) == rows & (sides[:, None] - 1).astype(np.int32))
            & (cells > 0)
        )
        (ranges, paths), matched_cells = np.divmod(on_row, len(rows)), cells.take(
            on_row
        )
        np.add.at(
            scores,
            starts[ranges] + self.columns[matched_cells],
            self.maxima[matched_cells] * factors[paths],
        )
        edges = np.stack([starts, np.minimum(starts + sides, len(scores) - 1)], axis=1)
        return (
            self.maxima.take(cells) @ factors
            + np.maximum.reduceat(scores, edges.ravel())[::2]
        )

    def _halve(
        self, starts, sides, cells, rows, width
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split the ranges and return the left halves, then the right halves, each with the child cell on every path."""
        half_sides = (sides >> 1).astype(np.int32)
        left = 4 * cells + (rows & half_sides[:, None] > 0) * np.int8(2)
        has_right = starts + half_sides < width
        sides = np.concatenate([half_sides, half_sides[has_right]])
        starts = np.concatenate([starts, (starts + half_sides)[has_right]])
        return (
            starts,
            sides,
            self._cell_of_flag.take(np.concatenate([left, left[has_right] + 1])),
        )

    @cached_property
    def _cell_of_flag(self) -> np.ndarray:
        """The rank directory that maps each quadrant flag to its child cell, or to 0 if the quadrant is empty."""
        flags = self.quadrants.ravel()
        return (np.cumsum(flags) + _ROOT_CELL) * flags


def _parent_indices(quadrants: np.ndarray) -> np.ndarray:
    """Return the parent index of each cell after the root."""
    return np.flatnonzero(quadrants) >> 2


def _spread_bits(values: np.ndarray) -> np.ndarray:
    """Insert a zero bit before each bit of the values, for Morton encoding."""
    spread = values.astype(np.int64)
    for shift, mask in _MORTON_SHIFT_MASKS:
        spread = (spread | spread << shift) & mask
    return spread
