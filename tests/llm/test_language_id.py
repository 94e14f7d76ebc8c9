"""Tests for language identification: forward-backward against path enumeration, and accuracy on held-out texts."""

from itertools import product

import numpy as np
import pytest

from patronage.llm import language_id
from tests.llm.corpus import SYLLABLES, documents, generate_text
from tests.support import assert_same_rows

LANGUAGES = list(SYLLABLES)
TRAINING_ROWS = [
    (doc_id, generate_text(doc_id, 80, LANGUAGES[doc_id % 3]), LANGUAGES[doc_id % 3])
    for doc_id in range(240)
]
TRAINING_ROWS += [
    (300, None, "aa"),
    (301, "123", "bb"),
    (302, "no label"),
    (None, "no id", "zz"),
    *TRAINING_ROWS[:3],
]


@pytest.fixture(scope="module")
def model(spark):
    return language_id.fit(documents(spark, TRAINING_ROWS))


def test_marginals_and_transition_counts_match_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(7, 3))
    transitions = rng.normal(size=(3, 3))
    is_start = np.isin(np.arange(7), [0, 4, 5])
    marginals = np.zeros((7, 3))
    counts = np.zeros((3, 3))
    for path in product(range(3), repeat=7):
        state_pairs = [(path[i - 1], path[i]) for i in np.flatnonzero(~is_start)]
        weight = np.exp(
            scores[range(7), path].sum()
            + sum(transitions[pair] for pair in state_pairs)
        )
        marginals[range(7), path] += weight
        np.add.at(counts, tuple(zip(*state_pairs)), weight)
    actual = language_id.compute_chain_marginals(scores, transitions, is_start)
    assert np.allclose(actual[0], marginals / marginals[0].sum()) and np.allclose(
        actual[1], counts / marginals[0].sum()
    )


def test_evidence_propagates_across_long_sequence():
    scores = np.zeros((1000, 2))
    scores[500, 1] = 20
    marginals, _ = language_id.compute_chain_marginals(
        scores, 14 * np.eye(2), np.arange(1000) == 0
    )
    assert np.allclose(
        marginals[:, 1], (1 + np.tanh(7) ** abs(np.arange(1000) - 500)) / 2
    )


def test_classifies_short_and_long_held_out_texts(spark, model):
    rows = [
        (doc_id, generate_text(doc_id, 3 + doc_id % 20, LANGUAGES[doc_id % 3]).upper())
        for doc_id in range(1000, 1200)
    ]
    rows.append(
        (1202, generate_text(1, 500, "aa") + " " + generate_text(2, 200_000, "cc"))
    )
    predictions = language_id.identify_languages(
        documents(spark, rows), model
    ).collect()
    assert len(predictions) == len(rows) and all(
        row.lang_pred == LANGUAGES[row.doc_id % 3] for row in predictions
    )
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_spans_align_with_language_switches(spark, model):
    aa_text = generate_text(1, 30, "aa")
    cc_text = generate_text(2, 10, "cc")
    bb_text = generate_text(3, 20, "bb")
    [row] = language_id.identify_languages(
        documents(spark, [(1, f"{aa_text}, {cc_text}! {bb_text}")]), model
    ).collect()
    starts = [0, len(aa_text) + 2, len(aa_text) + len(cc_text) + 4]
    assert [tuple(span) for span in row.spans] == list(
        zip(starts, [30, 10, 20], ["aa", "cc", "bb"])
    )
    assert row.lang_pred == "aa" and row.score == pytest.approx(0.5, abs=0.02)
    assert (
        np.diag(model.transitions).min()
        > model.transitions[~np.eye(3, dtype=bool)].max()
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (2, ""), (3, "12 ... 🦜"), (3, "12 ... 🦜"), (None, " ")]
    predictions = language_id.identify_languages(
        documents(spark, rows), model, keep=["doc_id", "score"]
    )
    assert_same_rows(predictions, [(doc_id, "und", 0.0, []) for doc_id, _ in rows])


def test_fit_is_independent_of_row_order(spark, model):
    refitted_model = language_id.fit(
        documents(spark, TRAINING_ROWS[::-1]).repartition(5)
    )
    assert refitted_model.languages == LANGUAGES and np.array_equal(
        refitted_model.weights, model.weights
    )


def test_handles_empty_training_and_inference_input(spark, model):
    empty_df = documents(spark, [])
    assert language_id.identify_languages(empty_df, model).count() == 0
    predictions = language_id.identify_languages(
        documents(spark, [(1, "kalo")]), language_id.fit(empty_df)
    )
    assert_same_rows(predictions, [(1, "und", 0.0, [])])
