"""Scoring tiles of vectors against each other inside a task, as matrices.

Tile pairs of equal shape are scored as one stack of matrices, so that a table of many tiny groups
costs no more calls than one of a few large groups.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa

from modelkeel.functions.vectors import to_matrix, normalize_rows

ProbeScores = Callable[[np.ndarray], np.ndarray]
"""Maps probes (tiles x m x d) to scores (tiles x m x n), higher being better."""

Scorer = Callable[[np.ndarray], ProbeScores]
"""Prepares candidates (tiles x n x d) once, for all the probes that will meet them."""

SCORE_DECIMALS = 9
_MAX_CELLS_PER_BATCH = 1 << 18
_MAX_VALUES_PER_BATCH = 1 << 18
_NUM_LANES = 256


def cosine_scores(candidates: np.ndarray) -> ProbeScores:
    """Score by cosine similarity, which is 0 for a zero vector."""
    directions = np.ascontiguousarray(normalize_rows(candidates).swapaxes(1, 2))
    return lambda probes: normalize_rows(probes) @ directions


def closeness_scores(candidates: np.ndarray) -> ProbeScores:
    """Score by negated Euclidean distance, from differences so that equal points give 0."""
    return lambda probes: -np.sqrt(
        sum((a - b) ** 2 for a, b in _iter_coordinates(probes, candidates))
    )


def overlap_scores(candidates: np.ndarray) -> ProbeScores:
    """Score boxes ``(left, top, right, bottom)`` by intersection over union."""

    def area(boxes: np.ndarray) -> np.ndarray:
        return np.prod(boxes[..., 2:] - boxes[..., :2], axis=-1)

    def score(probes: np.ndarray) -> np.ndarray:
        left, top, right, bottom = _iter_coordinates(probes, candidates)
        width = np.maximum(np.minimum(*right) - np.maximum(*left), 0)
        shared = width * np.maximum(np.minimum(*bottom) - np.maximum(*top), 0)
        return shared / (
            area(probes)[:, :, None] + area(candidates)[:, None, :] - shared
        )

    return score


def split_tile_batches(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """The tile pairs a few at a time, so that `match_tiles` needs little memory for any batch.

    Vectors as doubles and ``k`` matches per probe take many times the room of the batch itself.
    """
    for pairs in batches:
        m, n = (
            np.array(pairs[side].value_lengths(), int)
            for side in ("probes", "candidates")
        )
        width = len(pairs["probes"].flatten().field("vector")[0])
        values = (m + n) * width + 3 * m * np.minimum(n, k)
        _, starts = np.unique(
            (values.cumsum() - values) // _MAX_VALUES_PER_BATCH, return_index=True
        )
        for start, end in pairwise([*starts, len(pairs)]):
            yield pairs.slice(start, end - start)


def match_tiles(pairs: pa.RecordBatch, scorer: Scorer, k: int) -> pa.RecordBatch:
    """``(probe_id, candidate_id, score)`` for the ``k`` best candidates of each probe in a pair.

    A pair has ``probes`` and ``candidates``, lists of ``(id, vector)``. Scores are rounded to
    `PLACES`, and ties go to the earlier candidate.
    """
    probes = pairs["probes"].flatten()
    candidates = pairs["candidates"].flatten()
    ours = to_matrix(probes.field("vector"))
    theirs = to_matrix(candidates.field("vector"))
    found = []
    for probe_rows, candidate_rows in _group_pairs_by_shape(pairs):
        score = scorer(theirs[candidate_rows])
        height = max(1, _MAX_CELLS_PER_BATCH // candidate_rows.size)
        for strip in np.hsplit(probe_rows, range(height, probe_rows.shape[1], height)):
            rows, columns, scores = _top_k_per_row(
                score(ours[strip]).reshape(strip.size, -1), k
            )
            tiles = rows // strip.shape[1]
            found.append((strip.take(rows), candidate_rows[tiles, columns], scores))
    rows, columns, scores = map(np.concatenate, zip(*found, strict=True))
    return pa.record_batch(
        {
            "probe_id": probes.field("id").take(rows),
            "candidate_id": candidates.field("id").take(columns),
            "score": scores,
        }
    )


def _iter_coordinates(
    probes: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each coordinate of both sides, shaped so that they broadcast to tiles x m x n."""
    for axis in range(probes.shape[2]):
        yield probes[:, :, None, axis], np.ascontiguousarray(
            candidates[:, None, :, axis]
        )


def _group_pairs_by_shape(
    pairs: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For pairs of equal shape, the places of their probes (tiles x m) and their candidates."""
    shapes = np.column_stack(
        [pairs[side].value_lengths() for side in ("probes", "candidates")]
    )
    starts_by_shape = defaultdict(list)
    for shape, start in zip(
        shapes.tolist(), shapes.cumsum(axis=0) - shapes, strict=True
    ):
        starts_by_shape[tuple(shape)].append(start)
    for (m, n), starts in starts_by_shape.items():
        for stack in map(
            np.array, batched(starts, max(1, _MAX_CELLS_PER_BATCH // (m * n)))
        ):
            yield stack[:, :1] + np.arange(m), stack[:, 1:] + np.arange(n)


def _top_k_per_row(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and rounded score of each row's ``k`` best cells, the leftmost winning ties."""
    rows, columns = _find_top_k_candidates(scores, k)
    rounded = np.round(scores[rows, columns], SCORE_DECIMALS)
    by_merit = np.lexsort((columns, -rounded, rows))
    kept = by_merit[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[kept], columns[kept], rounded[kept]


def _find_top_k_candidates(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the few cells that can be among their row's ``k`` best, in one pass.

    Columns are dealt into lanes. The k-th highest of a row's lane maxima is a floor for its k best
    cells, so only lanes that reach the floor need a second look.
    """
    height, width = scores.shape
    lanes = min(width, max(_NUM_LANES, k))
    spare = width % lanes
    maxima = scores[:, : width - spare].reshape(height, -1, lanes).max(axis=1)
    maxima[:, :spare] = np.maximum(maxima[:, :spare], scores[:, width - spare :])
    floor = np.sort(maxima)[:, -min(k, lanes), None] - 2 * 10.0**-SCORE_DECIMALS
    rows, lane = np.divmod(np.flatnonzero(maxima >= floor), lanes)
    columns = lane[:, None] + np.arange(0, width, lanes)
    in_lanes = scores.take(rows[:, None] * width + columns, mode="clip")
    found = np.flatnonzero((in_lanes >= floor[rows]) & (columns < width))
    return rows[found // columns.shape[1]], columns.take(found)
