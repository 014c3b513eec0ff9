"""Tests for the corpus pipeline and behaviour shared by all corpus jobs."""

import pytest

import corpus_pipeline
from ringback.llm import queries, sql
from ringback.llm.queries import TABLES
from ringback.sources.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_equals_sql, replace_words, prose


def test_each_stage_takes_effect_and_preserves_clean_documents(
    spark, make_corpus, frame
):
    # The low-quality text and the secret token are synthetic test data.
    texts = {n: prose(n, 150) for n in range(20)}
    texts |= {n: prose(n, 150).upper().replace(" ", "!!! ### ") for n in range(20, 40)}
    texts |= {
        40: texts[1],
        41: replace_words(texts[2], 1, 1),
        42: f"{prose(42, 150)} token=k9Zq7Lw2",
    }
    rows = {n: (n, text, "aa", "web", len(text), 7, 8, 9) for n, text in texts.items()}
    schema = f"{TABLES['documents']}, score int, document int, redacted int"
    tables_dir = make_corpus(labels=[(n, int(n < 20)) for n in range(5, 35)])

    def run_stage(stage, input_rows):
        return sorted(
            materialize(stage(spark, frame(input_rows, schema), tables_dir)).collect()
        )

    filter_quality, filter_language, deduplicate, redact, pack = (
        stage for _, stage in corpus_pipeline.STAGES
    )
    clean_rows = [rows[n] for n in range(20)]
    result = run_stage(filter_quality, rows.values())
    assert result == [*clean_rows, rows[40], rows[41], rows[42]]
    assert (
        run_stage(
            filter_language,
            [*result, (50, "1234 5678", "aa"), (51, prose(1, 50, "cc"))],
        )
        == result
    )
    result = run_stage(deduplicate, result)
    assert result == [*clean_rows, rows[42]]
    redacted_text = f"{prose(42, 150)} token=<SECRET>"
    result = run_stage(redact, result)
    assert result == [
        *clean_rows,
        (42, redacted_text, "aa", "web", len(redacted_text), 7, 8, 9),
    ]
    assert [piece.doc_id for piece in run_stage(pack, result)] == [*range(20), 42]


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    [
        (stage, row_count)
        for (_, stage), row_count in zip(corpus_pipeline.STAGES, (21, 15, 17, 27, 27))
    ],
)
def test_each_stage_handles_nulls_and_duplicates_without_labels(
    spark, make_corpus, frame, stage, rows_left
):
    rows = [
        (doc_id, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for doc_id in (n, n, None)
    ]
    assert (
        len(stage(spark, frame(rows, TABLES["documents"]), make_corpus()).collect())
        == rows_left
    )


@pytest.mark.usefixtures("shuffle_output_keeps_vanishing")
def test_jobs_recover_from_lost_shuffle_output(spark, make_corpus):
    texts = [replace_words(prose(n % 9, 60), n, n % 3) for n in range(90)]
    tables_dir = make_corpus(
        documents=enumerate(texts),
        pages=[(n, "u", text) for n, text in enumerate(texts)],
        embeddings=[(n, [n % 7, n % 5, -n % 3]) for n in range(90)],
    )
    for job, reference_sql in {
        queries.near_duplicate_groups: sql.SHINGLE_GROUPS,
        queries.nearest_vectors: sql.TOP_INNER_PRODUCTS,
        queries.archived_pages: sql.RECORD_TYPES,
    }.items():
        assert_equals_sql(job(spark, tables_dir), tables_dir, reference_sql)
