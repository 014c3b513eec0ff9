from random import Random

import pytest

from ringback.llm import queries
from ringback.llm.language import (
    SEGMENT_BYTES,
    LanguageProfile,
    identify_languages,
    train_languages,
)
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import SYLLABLES, prose, read_rows

LABELLED_TEXT_SCHEMA = "text string, lang string"


def find_phrases_brute_force(text, reference):
    phrase_count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@pytest.mark.parametrize("seed", range(20))
def test_automaton_finds_longest_matches(seed):
    rng = Random(seed)
    reference = bytes(rng.choices(b"abc", k=rng.randint(1, 300)))
    text = bytes(rng.choices(b"abcx", [9, 9, 9, 1], k=rng.randint(1, SEGMENT_BYTES)))
    phrase_counts = LanguageProfile("x", reference).count_phrases(
        text.ljust(SEGMENT_BYTES, b"\0")
    )
    assert phrase_counts.tolist() == [find_phrases_brute_force(text, reference)]


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_tables, make_corpus
):
    documents = {row["doc_id"]: row for row in read_rows(sample_tables, "documents")}
    predictions = rows_of(queries.predicted_languages(spark, sample_tables))
    correct = [
        lang == documents[doc_id]["lang"]
        for doc_id, held_out, lang, _ in predictions
        if held_out
    ]
    assert len(predictions) == len(documents)
    assert sum(correct) >= 0.98 * len(correct) > 0

    relabelled = [
        (
            doc_id,
            documents[doc_id]["text"],
            "xx" if held_out else documents[doc_id]["lang"],
        )
        for doc_id, held_out, *_ in predictions
    ]
    rerun_df = queries.predicted_languages(spark, make_corpus(documents=relabelled))
    assert_same_rows(rows_of(rerun_df), predictions)


def test_handles_edge_case_long_and_duplicate_texts_with_conflicting_columns(frame):
    examples = [
        (prose(seed, 200, lang), lang) for lang in SYLLABLES for seed in range(5)
    ]
    invalid_examples = [(None, "dd"), ("123", "dd"), ("words", None)]
    model = train_languages(
        frame(examples + examples[:1] * 50 + invalid_examples, LABELLED_TEXT_SCHEMA)
    )
    assert [language.name for language in model] == ["aa", "bb", "cc"]

    expected = {
        None: "und",
        "": "und",
        "12 + 30 … 😀\x00": "und",
        prose(9, 5, "cc").upper(): "cc",
        f"{prose(9, 20_000, 'aa')} {prose(9, 80_000, 'bb')}": "bb",
        "漢字かな": "aa",
    }
    docs_df = frame(
        [(text, 5, 5) for text in expected] * 2, "text string, score int, lang_pred int"
    )
    rows = identify_languages(docs_df, model).collect()
    assert len(rows) == 2 * len(expected)
    for row in rows:
        is_known_script = row.text != "漢字かな"
        assert row.lang_pred == expected[row.text] or not is_known_script
        assert row.score == pytest.approx(
            int(is_known_script and row.lang_pred != "und"), abs=0.01
        )


def test_breaks_ties_by_language_frequency(frame):
    model = train_languages(
        frame(
            [("same words", lang) for lang in ("aa", "bb", "bb")], LABELLED_TEXT_SCHEMA
        )
    )
    result_df = identify_languages(frame([(1, "same words")]), model)
    assert rows_of(result_df.select("lang_pred", "score")) == [("bb", 0.5)]


def test_language_is_undetermined_without_labels(frame):
    docs_df = frame([("words", None)], LABELLED_TEXT_SCHEMA)
    result_df = identify_languages(docs_df, train_languages(docs_df))
    assert rows_of(result_df) == [("words", None, "und", 0.0, None)]
