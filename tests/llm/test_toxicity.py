"""Tests for toxicity classifier accuracy on unseen texts."""

import random

import pytest

from patronage.llm import toxicity
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import make_dataframe

# Harmless nonsense words used as placeholders for insults.
INSULTS = ["grumph", "blarg", "snivvet", "kalomiwug", "zok"]
LABEL_SCHEMA = "doc_id long, toxic int"


def example(number):
    rng = random.Random(number)
    words = generate_text(number, rng.randint(5, 400)).split()
    for _ in range(2 + len(words) // 60 if number % 5 == 0 else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS).upper() + "!")
    return number, " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [
            *map(example, range(400)),
            example(0),
            (400, None),
            (401, ""),
            (402, "x"),
            (None, "x"),
        ],
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in [*range(400), 0]]
    edge_case_labels = [(400, 0), (401, 0), (402, None), (999, 1), (None, 1)]
    return toxicity.fit(
        docs_df,
        with_conflicting_columns(
            make_dataframe(spark, LABEL_SCHEMA, labels + edge_case_labels)
        ),
    )


def test_classifies_unseen_texts_correctly(spark, model):
    scored_rows = toxicity.score(
        documents(spark, map(example, range(1000, 1400))), model
    ).collect()
    assert (
        sum((row.score >= 0.5) == (row.doc_id % 5 == 0) for row in scored_rows) >= 398
    )


def test_windows_cover_end_of_very_long_text(spark, model):
    text = generate_text(1, 2000 * toxicity.WINDOW_WORDS) + " grumph blarg"
    [row] = toxicity.score(documents(spark, [(1, text)]), model).collect()
    assert row.n_windows == 2001 and row.suspect_windows[-1] == 2000


def test_training_keeps_discriminative_codes_at_end_of_long_example(spark):
    codes_by_label = {0: [-1], 1: list(range(1300))}
    rows = [(doc_id, doc_id % 2, codes_by_label[doc_id % 2]) for doc_id in range(20)]
    samples = sorted(
        toxicity._select_discriminative_codes(
            make_dataframe(spark, "id long, label int, codes array<long>", rows)
        ).collect()
    )
    assert [
        code for row in samples if row.id == 1 for code in row.codes
    ] == codes_by_label[1]
    assert max(len(row.codes) for row in samples) == 512


def test_texts_without_letters_score_same_as_clean_text(spark, model):
    rows = [(1, None), (2, ""), (3, "123"), (3, "123"), (None, "ka lo")]
    scores = [
        row.score
        for row in toxicity.score(
            documents(spark, rows), model, keep=["doc_id", "score"]
        ).collect()
    ]
    assert len(scores) == 5 and len(set(scores)) == 1 and 0 < scores[0] < 0.1


def test_fit_and_score_handle_empty_input(spark):
    untrained_model = toxicity.fit(
        documents(spark, []), make_dataframe(spark, LABEL_SCHEMA, [])
    )
    assert toxicity.score(documents(spark, []), untrained_model).count() == 0
    [row] = toxicity.score(documents(spark, [example(0)]), untrained_model).collect()
    assert row.score < 0.5 and not row.suspect_windows
