"""LSH search compared with brute-force search, and the jobs that persist an LSH index."""

import numpy as np
import pytest

from modelkeel import stand_ins
from modelkeel.errors import NoDataError
from modelkeel.functions import hyperplanes
from modelkeel.functions.hyperplanes import ALL_BUCKETS, LshConfig
from modelkeel.functions.vectors import normalize_rows
from modelkeel.jobs import neighbors
from modelkeel.operators.retrieval import hashed_search
from tests.support import assert_rows, read_json_lines

VECTOR_SCHEMA = "corpus string, id int, vector array<float>"


def make_synthetic_embeddings(count, seed=0):
    """Return three sets of synthetic embeddings: isotropic, clustered and in a narrow cone."""
    rng = np.random.default_rng(seed)
    noise = rng.normal(size=(3, count, 16))
    centroids = rng.normal(size=(30, 16))
    clustered = centroids[rng.integers(0, 30, count)] + 0.4 * noise[1]
    datasets = {"even": noise[0], "clustered": clustered, "cone": 5 + noise[2]}
    return {
        name: vectors.astype(np.float32).astype(float)
        for name, vectors in datasets.items()
    }


def test_persisted_index_meets_target_recall_in_every_scope(spark, frame, output):
    scopes = make_synthetic_embeddings(2500)
    rows = [
        (name, 10_000 * scope_idx + row_idx, vector.tolist())
        for scope_idx, (name, vectors) in enumerate(scopes.items())
        for row_idx, vector in enumerate(vectors)
    ]
    config = LshConfig(bucket_rows=16)
    index = neighbors.write_index(
        frame(VECTOR_SCHEMA, rows), f"{output}/index", ["corpus"], config
    )
    bits = dict(index.scopes.select("scope.corpus", "bits").collect())
    assert 0 < bits["even"] < bits["cone"]
    links = neighbors.link_passages(
        spark, f"{output}/index", f"{output}/links", k=5, recall=0.95
    )
    links = links.toPandas()
    for scope_idx, vectors in enumerate(scopes.values()):
        cosines = normalize_rows(vectors) @ normalize_rows(vectors).T - 9 * np.eye(
            len(vectors)
        )
        scope_links = links[links["passage_id"] // 10_000 == scope_idx].sort_values(
            ["passage_id", "place"]
        )
        neighbor_indices = (
            scope_links["neighbor_id"].to_numpy().reshape(-1, 5) - 10_000 * scope_idx
        )
        exact_cosines = np.take_along_axis(cosines, neighbor_indices, axis=1)
        assert scope_links["cosine"].to_numpy() == pytest.approx(
            exact_cosines.ravel(), abs=1e-8
        )
        assert (np.diff(exact_cosines) < 0).all()
        assert (exact_cosines >= np.sort(cosines)[:, [-5]] - 1e-9).mean() >= 0.95


def test_fraction_of_scored_pairs_decreases_with_scope_size():
    fractions, config = [], LshConfig(bucket_rows=32)
    for bits in (5, 8, 11):
        passages, queries = (
            make_synthetic_embeddings(32 << bits)["even"],
            make_synthetic_embeddings(100, seed=1)["even"],
        )
        kth_cosines = np.sort(normalize_rows(queries) @ normalize_rows(passages).T)[
            :, -10
        ]
        passage_proj, query_proj = (
            hyperplanes.project_onto_hyperplanes(v, config)[..., :bits]
            for v in (passages, queries)
        )
        bucket_sizes = [
            np.bincount(hashes, minlength=1 << bits)
            for hashes in hyperplanes.signatures(passage_proj).T
        ]
        _, tables, buckets = hyperplanes.plan_probes(
            query_proj, kth_cosines, np.full(100, 1 << bits), 0.95
        )
        candidate_counts = np.where(
            tables == ALL_BUCKETS,
            len(passages),
            np.array(bucket_sizes)[tables, buckets],
        )
        fractions.append(candidate_counts.sum() / len(queries) / len(passages))
    assert fractions[0] > 2 * fractions[1] > 4 * fractions[2] and fractions[2] < 0.1


@pytest.mark.parametrize("noise", [0.03, 0.001])
def test_searches_near_duplicates_without_scoring_all_pairs(frame, monkeypatch, noise):
    vectors = make_synthetic_embeddings(9000)["even"]
    vectors[:3000] = (vectors[0] + noise * vectors[:3000]).astype(np.float32)
    passages = frame(
        VECTOR_SCHEMA, [("a", *row) for row in enumerate(vectors.tolist())]
    )
    index = hashed_search.build_index(passages, hashing=LshConfig(bucket_rows=32))
    candidate_counts = []
    original_match = hashed_search.matches_per_tile

    def counting_match(probes, bucketed_df, keys, *settings):
        candidate_counts.extend(
            probes.select(keys)
            .join(bucketed_df.groupBy(keys).count(), keys)
            .toPandas()["count"]
        )
        return original_match(probes, bucketed_df, keys, *settings)

    monkeypatch.setattr(hashed_search, "matches_per_tile", counting_match)
    hits = hashed_search.search_index(passages.where("id < 300"), index, 4)
    cosines = (
        hits.orderBy("query_id", "place").toPandas()["cosine"].to_numpy().reshape(-1, 4)
    )
    kth_cosines = np.sort(normalize_rows(vectors[:300]) @ normalize_rows(vectors).T)[
        :, [-4]
    ]
    assert (cosines >= kth_cosines - 1e-9).mean() >= 0.95
    assert sum(candidate_counts) < 0.6 * 300 * 3000


def test_handles_duplicates_singleton_scopes_and_distant_queries(frame):
    rows = [(None, n, [1.0, 0.0]) for n in range(300)] + [("alone", 900, [1.0, 1.0])]
    index = hashed_search.build_index(
        frame(VECTOR_SCHEMA, rows), ["corpus"], LshConfig(bucket_rows=4)
    )
    links = hashed_search.link_neighbors(index, 1)
    assert_rows(links, [(n, 1, int(n == 0), 1.0) for n in range(300)])
    queries = frame(VECTOR_SCHEMA, [(None, 1, [-1.0, 0.0]), ("unknown", 2, [1.0, 0.0])])
    hits = hashed_search.search_index(queries, index, 2, ["corpus"])
    assert_rows(hits, [(1, 1, 0, -1.0), (1, 2, 1, -1.0)])


def test_embedding_failure_does_not_affect_other_images(spark, frame, tmp_path, output):
    # Synthetic files; none is a valid image.
    contents = {
        "a": b"\x00\x08",
        "b": b"broken",
        "c": b"\x00\x08",
        "empty": b"",
        "z": b"\xff",
    }
    (image_dir := tmp_path / "images").mkdir()
    for name, content in contents.items():
        (image_dir / name).write_bytes(content)

    def embedder(images):
        if b"broken" in images:
            raise OSError("Cannot identify the image.")
        return stand_ins.byte_share_embedder(images)

    with pytest.raises(NoDataError):
        neighbors.read_index(spark, output)
    metadata = frame(
        "path string, caption string", [("a", ""), ("empty", "x"), ("gone", None)]
    )
    images = neighbors.index_images(spark, str(image_dir), output, embedder, metadata)
    indexed_df = images.where("status = 'indexed'").selectExpr(
        "path", "caption", "embedding[1]"
    )
    assert_rows(indexed_df, [("a", "", 0.5), ("c", None, 0.5), ("z", None, 0.0)])
    assert {line["path"] for line in read_json_lines(f"{output}/failures")} == {
        "b",
        "empty",
        "gone",
    }
    links = hashed_search.link_neighbors(neighbors.read_index(spark, output), 1)
    assert_rows(
        links.select("passage_id", "neighbor_id"), [("a", "c"), ("c", "a"), ("z", "a")]
    )
