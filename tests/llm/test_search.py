import math

import numpy as np
import pyarrow as pa
import pytest

from ringback.llm import queries, search, sql
from ringback.llm.search import (
    ColumnarVectors,
    quantize,
    find_pairs_reaching_threshold,
    top_inner_products,
)
from tests.comparing import rows_of
from tests.llm.corpus import assert_equals_sql


def test_sample_embeddings_match_brute_force(spark, sample_tables):
    neighbours_df = queries.nearest_vectors(spark, sample_tables)
    assert_equals_sql(neighbours_df, sample_tables, sql.TOP_INNER_PRODUCTS)


@pytest.mark.usefixtures("small_batches")
def test_handles_ties_and_invalid_vectors_across_tiles(spark, make_corpus, monkeypatch):
    monkeypatch.setattr(search, "QUERY_VALUES_PER_TASK", 500)
    monkeypatch.setattr(search, "CANDIDATES_PER_TASK", 300)
    vectors = (np.random.default_rng(1).integers(-2, 3, (900, 19)) / 64).tolist()
    vectors[::3] = [vectors[0]] * 300
    for vec_id, value in {20: None, 40: math.nan, 41: math.inf, 80: -math.inf}.items():
        vectors[vec_id] = [value] + [1.0] * 18
    vectors[100], vectors[140] = None, [0.0] * 19
    tables_dir = make_corpus(embeddings=enumerate(vectors, -40))
    assert_equals_sql(
        queries.nearest_vectors(spark, tables_dir), tables_dir, sql.TOP_INNER_PRODUCTS
    )


def test_handles_few_duplicate_and_ragged_vectors_with_conflicting_columns(frame):
    rows = [
        (0, [1, -0.01]),
        (0, [1, -0.01]),
        (1, [0.5]),
        (1, [0.5]),
        (2, [0, 1] + [9] * 20),
    ]
    rows += [(3, []), (None, [1, 1]), (4, [1e30, 0])]
    schema = "vec_id long, embedding array<float>, vector int, score int"
    vectors_df = quantize(frame([(*row, 7, 7) for row in rows], schema))
    assert sorted(
        rows_of(top_inner_products(vectors_df.where("vec_id = 0"), vectors_df))
    ) == [
        (0, 1, 1, 2048),
        (0, 2, 1, 2048),
        (0, 3, 3, 0),
        (0, 4, 2, -64),
    ]


@pytest.mark.parametrize("size", [3, 100, 2**28])
@pytest.mark.parametrize("rank", [1, 10, 150])
def test_pruning_keeps_exactly_the_pairs_at_or_above_threshold(size, rank):
    rng = np.random.default_rng(size)
    query_vectors, candidate_vectors = (
        rng.integers(-size, size, (count, 30)) for count in (12, 300)
    )
    candidate_vectors //= rng.integers(1, 4, (300, 1))
    exact_scores = query_vectors @ candidate_vectors.T
    thresholds = np.sort(exact_scores, axis=1)[:, -rank]
    columnar_vectors = (
        ColumnarVectors.of(
            pa.record_batch({"vec_id": range(len(x)), "vector": x.tolist()}), 4
        )
        for x in (query_vectors, candidate_vectors)
    )
    query_idx, candidate_idx, scores = find_pairs_reaching_threshold(
        *columnar_vectors, thresholds
    )
    assert np.array_equal(
        [query_idx, candidate_idx], np.nonzero(exact_scores >= thresholds[:, None])
    )
    assert np.array_equal(scores, exact_scores[query_idx, candidate_idx])
