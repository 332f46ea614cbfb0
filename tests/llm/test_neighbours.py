import math
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from paystrata.llm import neighbours, queries
from paystrata.llm.neighbours import build_index, nearest_neighbours
from paystrata.llm.polytopes import CrossPolytopeLSH, hadamard_transform
from tests.llm.samples import with_conflicting_columns
from tests.rows import create_df, values

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(vectors: np.ndarray, query_id: int, count: int = 10) -> list[tuple]:
    distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
    neighbour_ids = [
        vec_id
        for vec_id in np.argsort(distances, kind="stable").tolist()
        if vec_id != query_id
    ]
    return [
        (query_id, rank, vec_id, distances[vec_id])
        for rank, vec_id in enumerate(neighbour_ids[:count], start=1)
    ]


def recall(results: list[tuple], vectors: np.ndarray) -> float:
    ground_truth = {
        (query_id, row[2])
        for query_id in {row[0] for row in results}
        for row in brute_force(vectors, query_id)
    }
    return len(ground_truth & {(row[0], row[2]) for row in results}) / len(ground_truth)


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    columns = np.random.default_rng(0).normal(size=(16, 3))
    assert np.allclose(hadamard_transform(columns), matrix @ columns)


def test_probes_start_at_nearest_signed_axis_and_visit_each_bucket_once():
    vectors = np.random.default_rng(0).normal(size=(5, 20))
    single_lsh = CrossPolytopeLSH(20, tables=1, bits=6)
    rotated = single_lsh.rotate(vectors)[0, :, 0]
    assert np.allclose(np.linalg.norm(rotated, axis=1), 1)
    assert (
        single_lsh.cells(vectors)[:, 0].tolist()
        == np.hstack([rotated, -rotated]).argmax(axis=1).tolist()
    )

    composite_lsh = CrossPolytopeLSH(20, tables=2, bits=9)
    probes = composite_lsh.probes(vectors, 512)
    assert sorted(probes[0].ravel()) == list(range(1024))
    assert (probes[..., :7] == composite_lsh.probes(3 * vectors, 7)).all()


def test_meets_recall_target_for_queries_outside_tuning_sample(spark):
    vectors = np.random.default_rng(1).normal(size=(4000, 48))
    df = create_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    results = values(
        nearest_neighbours(
            build_index(df), df.filter("vec_id % 10 = 0"), sample_size=30
        )
    )
    assert len(results) == 4000 and recall(results, vectors) >= 0.9


def test_query_ranks_by_exact_distance_and_meets_recall_target(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    vectors = np.array(embeddings["embedding"].to_pylist())
    results = queries.nearest_embeddings(spark, str(data_root / "sf0.1")).collect()
    assert [row[:2] for row in results] == list(
        product(range(0, len(vectors), 100), range(1, 11))
    )
    assert [row.score for row in results] == pytest.approx(
        [math.dist(vectors[row.query_id], vectors[row.vec_id]) for row in results],
        rel=1e-12,
    )
    assert recall(results, vectors) >= 0.9


def test_splits_skewed_bucket_and_breaks_ties_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LANE_ROWS", 40)
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 4000)
    vectors = np.random.default_rng(2).normal(size=(600, 8))
    vectors[::3] = vectors[0]
    df = create_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(df)
    assert index.lanes.filter("lanes >= 5").count() >= index.hashes.tables
    results = values(nearest_neighbours(index, df.filter("vec_id IN (0, 300)")))
    assert results == brute_force(vectors, 0) + brute_force(vectors, 300)


def test_neighbours_match_brute_force_with_many_duplicates(spark):
    vectors = np.random.default_rng(3).normal(size=(900, 8))
    vectors[::3], vectors[1::3], vectors[2] = (
        vectors[0],
        vectors[0] + 1e-9,
        vectors[0] + 3e-9,
    )
    df = create_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    query_ids = [0, 1, 2, 30, 33, 897]
    results = values(
        nearest_neighbours(build_index(df), df.filter(df.vec_id.isin(query_ids)))
    )
    assert results == [
        row for query_id in query_ids for row in brute_force(vectors, query_id)
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [5.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    df = with_conflicting_columns(
        create_df(
            spark,
            EMBEDDINGS_SCHEMA,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
        )
    )
    result_df = nearest_neighbours(build_index(df), df.filter("vec_id NOT IN (1, 2)"))
    assert values(result_df) == [(0, 1, 1, 2.0), (0, 2, 2, 5.0)]


@pytest.mark.parametrize(
    "table", [(EMBEDDINGS_SCHEMA, []), ("vec_id bigint, embedding int", [(0, None)])]
)
def test_input_without_vectors_returns_no_neighbours(spark, table):
    df = create_df(spark, *table)
    assert values(nearest_neighbours(build_index(df), df)) == []
