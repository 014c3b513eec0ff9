from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ringback.llm import components, near_duplicates, queries, sql
from ringback.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from ringback.llm.signatures import MinHash
from ringback.operators import skew
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_equals_sql, replace_words, prose


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


@pytest.fixture
def tangle(make_corpus):
    """Build a corpus of document clusters with near-threshold similarities and shuffled IDs."""
    original, passage = prose(1, 150), prose(2, 60)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[original] * 40,
        *(replace_words(original, seed, 1 + seed % 7) for seed in range(90)),
        *(f"{passage} {prose(seed, 6 + seed % 30)}" for seed in range(100, 170)),
        *(
            make_numbered_words("chain", shift, shift + 60)
            for shift in range(0, 300, 7)
        ),
        *(prose(seed, 40) for seed in range(200, 230)),
    ]
    Random(0).shuffle(texts)
    return make_corpus(documents=enumerate(texts, -20))


def test_sample_documents_match_brute_force(spark, sample_tables):
    groups_df = queries.near_duplicate_groups(spark, sample_tables)
    assert_equals_sql(groups_df, sample_tables, sql.SHINGLE_GROUPS)


def test_near_threshold_clusters_match_brute_force(spark, tangle):
    assert_equals_sql(
        queries.near_duplicate_groups(spark, tangle), tangle, sql.SHINGLE_GROUPS
    )


@pytest.mark.usefixtures("small_keys_are_busy", "small_batches")
def test_fine_grained_partitioning_preserves_results(spark, tangle, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 20)
    monkeypatch.setattr(near_duplicates, "HOME_SHINGLES", 2000)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 0)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "SHARES_PER_PARTITION", 150)
    assert_equals_sql(
        queries.near_duplicate_groups(spark, tangle), tangle, sql.SHINGLE_GROUPS
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(frame):
    long_text = make_numbered_words("long", 0, 60_000)
    texts = [
        make_numbered_words("a", 0, 44),
        make_numbered_words("a", 0, 34).upper(),
        make_numbered_words("b", 0, 45),
        make_numbered_words("b", 0, 34),
        long_text,
        replace_words(long_text, 1, 100),
        make_numbered_words("long", 0, 45_000)
        + " "
        + make_numbered_words("other", 0, 15_000),
    ]
    assert sorted(rows_of(group_near_duplicates(frame(enumerate(texts))))) == [
        (0, 40, 0, True),
        (1, 30, 0, False),
        (2, 41, 2, True),
        (3, 30, 3, True),
        (4, 59_996, 4, True),
        (5, 59_996, 4, False),
        (6, 59_996, 6, True),
    ]


def test_handles_null_and_duplicate_ids_with_conflicting_columns(frame):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (2, "c d"),
        (3, "c d"),
        (4, None),
    ]
    schema = "doc_id long, text string, kept int, node int, id int, digest int"
    docs_df = frame([(*row, 7, 7, 7, 7) for row in rows], schema)
    assert_same_rows(
        rows_of(group_near_duplicates(docs_df)),
        [(None, 1, None, True), *[(1, 1, 1, True), (2, 1, 1, False)] * 2]
        + [(3, 1, 1, False), (4, 0, 4, True)],
    )
    expected = [(None, "a b"), (1, "a b"), (4, None)]
    assert_same_rows(
        rows_of(drop_near_duplicates(docs_df)), [(*row, 7, 7, 7, 7) for row in expected]
    )


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_signatures_within_radius_share_a_bucket(frame, errors):
    minhash = MinHash(chunks=3, chunk_length=4, chunk_errors=errors)
    positions = range(minhash.length)
    differences = [(), *combinations(positions, minhash.radius)]
    signatures = [
        [int(position in changed) for position in positions] for changed in differences
    ]
    entries = rows_of(
        minhash.buckets(frame(enumerate(signatures), "id int, signature array<short>"))
    )
    reference_buckets = {bucket for sig_id, bucket in entries if sig_id == 0}
    assert {sig_id for sig_id, bucket in entries if bucket in reference_buckets} == set(
        range(len(signatures))
    )


@pytest.mark.parametrize("bits", [2, 16])
def test_signature_distances_are_binomial(bits):
    minhash = MinHash(bits=bits)
    left, right = (
        minhash.matrix(
            minhash.sign(
                pa.array(make_numbered_words(f"p{n}w", 0, end) for n in range(2000))
            )[1]
        )
        for end in (44, 34)
    )
    distances = (left != right).sum(axis=1)
    mismatch_prob = 0.25 * (1 - 2**-bits)
    assert distances.mean() == pytest.approx(minhash.length * mismatch_prob, rel=0.02)
    assert distances.var() == pytest.approx(
        minhash.length * mismatch_prob * (1 - mismatch_prob), rel=0.15
    )


def test_large_near_duplicate_group_skips_pairwise_comparison(frame, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("the first tries left a bucket contested")

    monkeypatch.setattr(near_duplicates, "_into_tiles", fail_if_called)
    original = prose(3, 120)
    docs_df = frame((seed, replace_words(original, seed, 1)) for seed in range(1500))
    assert rows_of(group_near_duplicates(docs_df).groupBy("component_id").count()) == [
        (0, 1500)
    ]


def test_candidate_pair_is_assigned_to_exactly_one_bucket(frame):
    minhash = MinHash()
    signatures = (np.random.default_rng(1).random((50, minhash.length)) < 0.2).astype(
        np.int16
    )
    signatures_df = frame(
        enumerate(signatures.tolist()), "id int, signature array<short>"
    )
    entries = rows_of(minhash.buckets(signatures_df))
    reference_buckets = {bucket for sig_id, bucket in entries if sig_id == 0}
    assert sorted(
        sig_id
        for sig_id, bucket in entries
        if bucket in reference_buckets
        and minhash.meet_first_in(bucket, signatures[[0]], signatures[[sig_id]])[0]
    ) == list(range(50))
