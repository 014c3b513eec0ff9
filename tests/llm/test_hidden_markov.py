import math
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ringback.llm import lexicon, queries, sql
from ringback.llm.hidden_markov import (
    HiddenMarkovModel,
    score_corpus,
    score_documents,
    train_model,
)
from ringback.llm.lexicon import encode_corpus
from tests.comparing import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, prose, run_sql

SEQUENCES = [[1], [0, 3, 3, 2, 1], [2, 0], [1, 1, 0, 2, 3]]
PACKED_SEQUENCES = np.concatenate(SEQUENCES), np.array(
    [len(sequence) for sequence in SEQUENCES]
)


@pytest.fixture
def model():
    dirichlet = np.random.default_rng(1).dirichlet
    return HiddenMarkovModel(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3)
    )


def compute_path_probabilities(model, symbols):
    return {
        path: model.starts[path[0]]
        * math.prod(model.moves[transition] for transition in pairwise(path))
        * model.emissions[path, symbols].prod()
        for path in product(range(3), repeat=len(symbols))
    }


def assert_base_matches_sql(rows, tables_dir):
    expected = sorted(rows_of(run_sql(tables_dir, sql.UNIGRAM_SCORES)))
    assert [row[:5] for row in rows] == [row[:5] for row in expected]
    assert [row.base_score for row in rows] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert all(-math.inf < row.score < 0 for row in rows)


def test_forward_algorithm_sums_over_all_paths(model):
    expected = [
        math.log10(sum(compute_path_probabilities(model, symbols).values()))
        for symbols in SEQUENCES
    ]
    assert model.log_likelihoods(*PACKED_SEQUENCES) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_match_brute_force(model):
    starts, transitions, emissions = expected = [
        np.zeros_like(params) for params in model
    ]
    for symbols in SEQUENCES:
        path_probs = compute_path_probabilities(model, symbols)
        for path, prob in path_probs.items():
            posterior = prob / sum(path_probs.values())
            starts[path[0]] += posterior
            np.add.at(emissions, (path, symbols), posterior)
            for transition in pairwise(path):
                transitions[transition] += posterior
    for actual_counts, expected_counts in zip(
        model.expected_counts(*PACKED_SEQUENCES), expected
    ):
        assert actual_counts == pytest.approx(expected_counts)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_tables):
    rows = sorted(queries.language_model_scores(spark, sample_tables).collect())
    assert_base_matches_sql(rows, sample_tables)
    held_out = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.25 * sum(row.n_tokens for row in held_out)


def test_scores_edge_case_and_long_texts_across_blocks(spark, make_corpus, monkeypatch):
    monkeypatch.setattr(lexicon, "BLOCK_BYTES", 2000)
    large_vocab_text = " ".join(map(str, range(70_000)))
    texts = [
        *EDGE_CASE_TEXTS * 3,
        large_vocab_text,
        *(prose(n, 50, lang) for n in range(30) for lang in SYLLABLES),
    ]
    tables_dir = make_corpus(documents=enumerate(texts))
    rows = sorted(queries.language_model_scores(spark, tables_dir).collect())
    assert_base_matches_sql(rows, tables_dir)


def test_training_increases_likelihood_and_learns_word_order(frame):
    aa_words, bb_words = (prose(99, 100, lang).split() for lang in ("aa", "bb"))
    interleaved = [word for pair in zip(aa_words, bb_words) for word in pair]
    texts = [" ".join(aa_words + bb_words), " ".join(interleaved)]
    texts += [prose(n, 300, lang) for n in range(40) for lang in ("aa", "bb")]
    corpus = encode_corpus(frame(enumerate(texts)), col("doc_id") > 1, own_symbols=50)
    log_likelihoods = []
    for iterations in (0, 1, 4):
        rows = sorted(
            score_corpus(corpus, train_model(corpus, 4, iterations)).collect()
        )
        log_likelihoods.append(sum(row.score for row in rows[2:]))
    assert log_likelihoods == sorted(log_likelihoods)
    assert rows[0].base_score == pytest.approx(rows[1].base_score)
    assert rows[0].score > rows[1].score + 30


@pytest.mark.parametrize(("training", "known", "total"), [(True, 3, 9), (None, 0, 0)])
def test_handles_null_and_duplicate_ids_with_conflicting_columns(
    frame, training, known, total
):
    schema = "doc_id long, text string, word int, training int, score int"
    docs_df = frame([(doc_id, "a b", 1, 1, 1) for doc_id in (None, 1, 1)], schema)
    rows = score_documents(docs_df, lit(training), iterations=1).collect()
    assert [row[2:5] for row in rows] == [(3, known, total)] * 3
    assert len({row.score for row in rows}) == 1 and math.isfinite(rows[0].score)
