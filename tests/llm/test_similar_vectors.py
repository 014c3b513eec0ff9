import math

import numpy as np
import pyarrow as pa
import pytest

from ringback.llm import queries, similar_vectors, sql
from ringback.llm.binary_codes import Quantiser, learn_rotation
from ringback.llm.similar_vectors import group_similar_vectors
from ringback.operators import skew
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import assert_equals_sql, run_sql, turned


def test_sample_embeddings_match_brute_force(spark, sample_tables):
    groups_df = queries.similar_vector_groups(spark, sample_tables)
    assert_equals_sql(groups_df, sample_tables, sql.COSINE_GROUPS)


@pytest.mark.usefixtures("small_keys_are_busy", "small_batches")
def test_handles_skewed_groups_and_invalid_vectors_across_tiles(
    spark, make_corpus, monkeypatch
):
    monkeypatch.setattr(similar_vectors, "TILE_ROWS", 30)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    rng = np.random.default_rng(1)
    duplicate, centroid, *base_vectors = rng.standard_normal((60, 32))
    vectors = (
        [duplicate] * 100
        + [3 * turned(centroid, 0.99, rng) for _ in range(200)]
        + base_vectors
    )
    vectors += [
        turned(vector, cosine, rng)
        for vector in base_vectors
        for cosine in (0.97, 0.929)
    ]
    vectors += [turned(duplicate, 0.98, rng), None, *[np.zeros(32)] * 4]
    vectors += [[value, *duplicate[1:]] for value in (None, math.nan, math.inf)] * 2
    labels = [None if n % 17 == 0 else n % 2 for n in range(len(vectors))]
    rows = zip(
        rng.permutation(len(vectors)),
        (v if v is None else list(v) for v in vectors),
        labels,
    )
    tables_dir = make_corpus(embeddings=rows)
    assert_equals_sql(
        queries.similar_vector_groups(spark, tables_dir), tables_dir, sql.COSINE_GROUPS
    )


@pytest.mark.parametrize("offset", [0, 1], ids=["centred", "in a cone"])
def test_recall_at_similarity_threshold(spark, make_corpus, offset):
    rng = np.random.default_rng(2)
    vectors = list(rng.standard_normal((1000, 64)) + offset)
    vectors += [turned(vector, 0.9301, rng) for vector in vectors]
    tables_dir = make_corpus(
        embeddings=[(n, list(vector), 0) for n, vector in enumerate(vectors)]
    )
    actual = np.array(
        sorted(rows_of(queries.similar_vector_groups(spark, tables_dir)))
    )[:, 1]
    expected = np.array(sorted(rows_of(run_sql(tables_dir, sql.COSINE_GROUPS))))[:, 1]
    assert (actual <= expected).all()
    assert actual.sum() >= 0.99 * expected.sum() >= 1980


def test_handles_null_and_duplicate_ids_and_ragged_vectors_with_conflicting_columns(
    frame,
):
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [9, 1]),
        (None, [1, 0]),
        (3, [1, 0, 0]),
        (4, [2, 0, 0]),
    ]
    schema = "vec_id long, embedding array<float>, label string, node int, kept int"
    embeddings_df = frame([(*row, "x", 7, 7) for row in [*rows, (5, [])]], schema)
    assert_same_rows(
        rows_of(group_similar_vectors(embeddings_df)),
        [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 0, None, True)]
        + [(3, 1, 3, True), (4, 1, 3, False), (5, 0, 5, True)],
    )


def test_learned_rotation_has_lower_quantisation_loss_than_random_rotations():
    rng = np.random.default_rng(3)
    points = rng.standard_normal((500, 8)) * np.geomspace(2, 0.2, 8)

    def loss(rotation):
        return np.square(np.sign(points @ rotation) - points @ rotation).sum()

    rotation = learn_rotation(points, rng)
    assert rotation @ rotation.T == pytest.approx(np.eye(8))
    assert all(
        loss(rotation) < loss(q)
        for q in np.linalg.qr(rng.standard_normal((20, 8, 8))).Q
    )


def test_bits_are_balanced_for_vectors_with_nonzero_mean():
    vectors = pa.array(
        (np.random.default_rng(4).standard_normal((2000, 32)) + 0.5).tolist()
    )
    chunks = Quantiser.fit(vectors, 0.93, chunk_bits=8, miss_rate=0.001).chunks(vectors)
    bit_means = np.unpackbits(chunks.astype(np.uint8), axis=1).mean(axis=0)
    assert bit_means == pytest.approx(np.full(len(bit_means), 0.5), abs=0.05)
