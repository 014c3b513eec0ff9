import numpy as np
import pytest

from ringback.llm import queries
from ringback.llm.quality import score_quality, train_quality
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, read_rows

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed, words):
    """Generate synthetic, deliberately corrupted text."""
    return prose(seed, words).upper().replace(" ", "!!! ### ")


def test_scores_held_out_documents_without_label_leakage(
    spark, sample_tables, make_corpus
):
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_tables, "labels")
    }
    scores = rows_of(queries.quality_scores(spark, sample_tables))
    held_out = {row[0]: row for row in scores if row[1] and row[0] in labels}
    y_true, y_prob, y_pred = np.array(
        [(labels[doc_id], *row[2:]) for doc_id, row in held_out.items()]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.97
    assert y_pred[y_true == 0].mean() <= 0.15
    assert np.mean((y_prob - y_true) ** 2) < 0.25 * y_true.var()

    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out)) for doc_id, label in labels.items()
    ]
    documents = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_tables, "documents")
    ]
    rerun_df = queries.quality_scores(
        spark, make_corpus(documents=documents, labels=flipped_labels)
    )
    assert_same_rows(rows_of(rerun_df), scores)


def test_handles_edge_case_long_and_duplicate_rows_with_conflicting_columns(frame):
    texts = [
        *(make_text(seed, 150) for seed in range(20) for make_text in (junk, prose)),
        None,
        "",
    ]
    labels = [
        *((n, n % 2) for n in range(42)),
        (0, 0),
        (2, None),
        (None, 1),
        (3, 7),
        (99, 0),
    ]
    model = train_quality(
        frame([*enumerate(texts), (None, "no id")]), frame(labels, LABELS_SCHEMA)
    )

    expected = {
        prose(50, 100_000): 1,
        f"{prose(50, 2000)} {junk(50, 100_000)}": 0,
        None: 0,
        "": 0,
    }
    rows = [(text, "x", "y") for text in [*expected, *EDGE_CASE_TEXTS] * 2]
    scored_rows = score_quality(
        frame(rows, "text string, score string, predicted string"), model
    ).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert {row.text: row.predicted for row in scored_rows}.items() >= expected.items()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 2 / 3), ([(1, 0), (2, 0)], 0.25)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(frame, labels, score):
    docs_df = frame([(1, "some words"), (2, "other words")])
    scored_df = score_quality(
        docs_df, train_quality(docs_df, frame(labels, LABELS_SCHEMA))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 2)


def test_trains_with_one_example_per_class(frame):
    docs_df = frame([(0, junk(1, 40)), (1, prose(1, 40))])
    scored_df = score_quality(
        docs_df, train_quality(docs_df, frame([(0, 0), (1, 1)], LABELS_SCHEMA))
    )
    assert sorted(rows_of(scored_df.select("doc_id", "predicted"))) == [(0, 0), (1, 1)]


def test_boilerplate_header_is_not_learned_as_low_quality(frame):
    header = prose(0, 40, "bb")
    texts = [
        text
        for seed in range(40)
        for text in (f"{header}\n{junk(seed, 99)}", prose(seed, 99))
    ]
    model = train_quality(
        frame(enumerate(texts)), frame([(n, n % 2) for n in range(80)], LABELS_SCHEMA)
    )
    assert all(header[:40].encode() not in pair.bad for pair in model)
