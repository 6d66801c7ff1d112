"""Tests for assigning synthetic vectors to cells and searching the stored cell index."""

import numpy as np
import pytest

from modelkeel.errors import NoDataError, TooManyFailuresError
from modelkeel.functions.matching import match_tiles
from modelkeel.functions.vectors import normalize_rows
from modelkeel.jobs import neighbors
from modelkeel.operators.retrieval import cells
from modelkeel.operators.retrieval.cells import Regions

VECTOR_SCHEMA = "id long, vector array<double>"


def sample_near_points(points, count, noise_std, seed):
    rng = np.random.default_rng(seed)
    samples = points[rng.integers(len(points), size=count)]
    return samples + noise_std * rng.standard_normal(samples.shape)


@pytest.fixture(scope="module")
def themes():
    return np.random.default_rng(0).standard_normal((20, 16))


@pytest.mark.parametrize(
    ("count", "agreement"), [(1, 1.0), (8, 1.0), (100, 0.99), (10_000, 0.95)]
)
def test_regions_assign_most_vectors_to_nearest_cell(themes, count, agreement):
    centroids = sample_near_points(themes, count, 0.5, 1)
    vectors = sample_near_points(themes, 2000, 0.5, 2)
    nearest_cells = (vectors @ normalize_rows(centroids).T).argmax(axis=1)
    assert np.mean(Regions(centroids).cells_of(vectors) == nearest_cells) >= agreement


def test_regions_handle_duplicate_and_zero_centroids():
    centroids = np.array([[0.0, 0.0], *[[1.0, 0.0]] * 30, [0.0, 2.0]])
    assert Regions(centroids).cells_of(np.array([[5.0, 1.0], [1.0, 5.0]])).tolist() == [
        1,
        31,
    ]


def test_stored_index_is_complete_and_not_rebuilt_on_search(
    frame, themes, output, monkeypatch
):
    passages = sample_near_points(themes, 3000, 0.5, 1)
    queries = sample_near_points(themes, 200, 0.5, 2)
    passages[:1000] = queries[0]
    index = neighbors.write_cell_index(
        frame(VECTOR_SCHEMA, enumerate(passages.tolist())), output
    )
    assert index.entries.dropna().count() == len(passages)

    monkeypatch.setattr(cells, "fit_cells", lambda *_: pytest.fail("Fitted again."))
    monkeypatch.setattr(cells, "Regions", lambda *_: pytest.fail("Filed again."))
    queries_df = frame(
        VECTOR_SCHEMA, [*enumerate(queries.tolist()), (-1, None), (-2, [1.0])]
    )
    hits = neighbors.find_passages(queries_df, output, f"{output}/hits").collect()
    cosines = normalize_rows(queries) @ normalize_rows(passages).T
    cutoffs = np.sort(cosines)[:, -10] - 1e-6
    assert {hit.query_id for hit in hits} == set(range(len(queries)))
    assert (
        sum(
            cosines[hit.query_id, hit.passage_id] >= cutoffs[hit.query_id]
            for hit in hits
        )
        > 1800
    )
    assert sorted(hit.passage_id for hit in hits if hit.query_id == 0) == list(
        range(10)
    )
    with pytest.raises(TooManyFailuresError):
        neighbors.find_passages(queries_df.where("id < 0"), output, f"{output}/hits")


def test_queries_probing_most_cells_are_scored_in_batches(frame, output, monkeypatch):
    def match_with_probe_limit(pairs, scorer, k):
        if len(pairs["probes"].flatten()) > 8000:
            raise MemoryError("Too many queries at once.")
        return match_tiles(pairs, scorer, k)

    monkeypatch.setattr(
        "modelkeel.operators.core.neighbors.match_tiles", match_with_probe_limit
    )
    passages, queries = np.split(
        np.random.default_rng(0).standard_normal((3900, 32)), [900]
    )
    neighbors.write_cell_index(
        frame(VECTOR_SCHEMA, enumerate(passages.tolist())), output
    )
    queries_df = frame(VECTOR_SCHEMA, enumerate(queries.tolist()))
    hits = neighbors.find_passages(queries_df, output, f"{output}/hits").toPandas()
    cosines = normalize_rows(queries) @ normalize_rows(passages).T
    cutoffs = np.sort(cosines)[:, -10] - 1e-6
    assert len(hits) == 10 * len(queries)
    assert np.allclose(hits["cosine"], cosines[hits["query_id"], hits["passage_id"]])
    assert np.mean(hits["cosine"] >= cutoffs[hits["query_id"]]) >= 0.9


def test_missing_index_raises_and_empty_index_returns_no_hits(frame, output):
    queries_df = frame(VECTOR_SCHEMA, [(1, [1.0, 2.0])])
    with pytest.raises(NoDataError):
        neighbors.find_passages(queries_df, output, f"{output}/hits")
    neighbors.write_cell_index(frame(VECTOR_SCHEMA, []), output)
    assert neighbors.find_passages(queries_df, output, f"{output}/hits").isEmpty()


def test_empty_query_set_returns_no_hits(frame, output):
    neighbors.write_cell_index(frame(VECTOR_SCHEMA, [(1, [1.0, 2.0])]), output)
    assert neighbors.find_passages(
        frame(VECTOR_SCHEMA, []), output, f"{output}/hits"
    ).isEmpty()
