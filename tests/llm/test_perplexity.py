"""Tests for the sharded language model against a recursive Kneser-Ney reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from patronage.llm import perplexity
from patronage.settings import session_settings
from tests.llm.corpus import documents, generate_text, split_words


def zipf_text(seed):
    rng = random.Random(seed)
    return " ".join(
        f"w{int(rng.paretovariate(0.45))}" for _ in range(rng.randint(1, 60))
    )


TRAINING_TEXTS = [*map(zipf_text, range(300)), None, "", "W1 w1\tw1"]
EVALUATION_TEXTS = [
    *map(zipf_text, range(290, 330)),
    None,
    "",
    "never seen before",
    "w1 w2 " * 20_000,
    generate_text(1, 50, "cc"),
]


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, vocabulary):
        self.vocabulary = vocabulary
        self.unknown_words = (
            len({word for text in texts for word in split_words(text)} - vocabulary) + 1
        )
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_freqs, self.discounts[order] = Counter(counts.values()), [
                0,
                0.5,
                1,
                1.5,
            ]
            if all(count_freqs[k] for k in (1, 2, 3, 4)):
                y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                estimates = [
                    1 - 2 * y * count_freqs[2] / count_freqs[1],
                    2 - 3 * y * count_freqs[3] / count_freqs[2],
                    3 - 4 * y * count_freqs[4] / count_freqs[3],
                ]
                self.discounts[order] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[order]
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text):
        words = [
            "<s>",
            "<s>",
            *(
                word if word in self.vocabulary else "<unk>"
                for word in split_words(text)
            ),
            "</s>",
        ]
        return list(zip(words, words[1:], words[2:]))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.vocabulary) + 2)
        followers = self.followers.get(ngram[:-1])
        discount = self.discounts[len(ngram)]
        if not followers:
            return self.probability(ngram[1:])
        count, backoff_mass = followers.get(ngram[-1], 0), sum(
            discount[min(count, 3)] for count in followers.values()
        )
        return (
            count - discount[min(count, 3)] + backoff_mass * self.probability(ngram[1:])
        ) / sum(followers.values())

    def perplexity(self, text):
        ngrams = Counter(self.trigrams(text))
        probabilities = {
            ngram: self.probability(ngram)
            / (self.unknown_words if ngram[2] == "<unk>" else 1)
            for ngram in ngrams
        }
        return math.exp(
            -sum(
                count * math.log(probabilities[ngram])
                for ngram, count in ngrams.items()
            )
            / ngrams.total()
        )


def assert_matches_reference(result_df, reference_model, texts):
    expected = {
        (doc_id, len(split_words(text))): reference_model.perplexity(text)
        for doc_id, text in enumerate(texts)
    }
    rows = result_df.collect()
    assert len(rows) == len(texts)
    assert {(row.doc_id, row.n_words): row.perplexity for row in rows} == pytest.approx(
        expected, rel=1e-5
    )


@pytest.fixture(scope="module")
def model(spark):
    return perplexity.fit(documents(spark, enumerate(TRAINING_TEXTS)))


@pytest.fixture(scope="module")
def textbook():
    return ReferenceKneserNey(
        TRAINING_TEXTS, {word for text in TRAINING_TEXTS for word in split_words(text)}
    )


def test_reference_model_is_normalized_and_uses_estimated_discounts(textbook):
    outcomes = [*textbook.vocabulary, "<unk>", "</s>"]
    assert sum(
        textbook.probability(("w1", "w2", word)) for word in outcomes
    ) == pytest.approx(1)
    assert all(discounts[1] != 0.5 for discounts in textbook.discounts.values())


@pytest.mark.parametrize(("passes", "partitions"), [(3, 8), (1, 128)])
def test_perplexities_match_reference(spark, model, textbook, passes, partitions):
    docs_df = documents(
        spark, [*enumerate(EVALUATION_TEXTS), (0, EVALUATION_TEXTS[0]), (None, "no id")]
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert_matches_reference(
            perplexity.compute_perplexities(docs_df, model, passes=passes),
            textbook,
            EVALUATION_TEXTS,
        )


@pytest.mark.parametrize(
    ("trusted", "vocabulary"), [(["a b a c a b d", "b a e"], set("abcde")), ([], set())]
)
def test_handles_small_vocabulary_and_empty_training_set(spark, trusted, vocabulary):
    small_model = perplexity.fit(documents(spark, enumerate(trusted)))
    texts = ["a b c z", ""]
    result_df = perplexity.compute_perplexities(
        documents(spark, enumerate(texts)), small_model, passes=1
    )
    assert_matches_reference(result_df, ReferenceKneserNey(trusted, vocabulary), texts)


def test_large_vocabulary_retains_singleton_words(spark):
    training_texts = [
        *TRAINING_TEXTS,
        *(
            " ".join(f"r{row}x{position}" for position in range(1000))
            for row in range(501)
        ),
    ]
    texts = ["r7x1 r7x2 r7x3", "never seen before", "w1 r7x1 w1 w2"]
    large_model = perplexity.fit(documents(spark, enumerate(training_texts)))
    result_df = perplexity.compute_perplexities(
        documents(spark, enumerate(texts)), large_model, passes=1
    )
    assert_matches_reference(
        result_df,
        ReferenceKneserNey(
            training_texts,
            {word for text in training_texts for word in split_words(text)},
        ),
        texts,
    )


@pytest.mark.parametrize("frequent_words", [0, 5])
def test_frequent_word_limit_does_not_affect_results(
    spark, monkeypatch, textbook, frequent_words
):
    monkeypatch.setattr(perplexity, "_FREQUENT_WORDS", frequent_words)
    hashed_model = perplexity.fit(documents(spark, enumerate(TRAINING_TEXTS)))
    assert len(hashed_model.coding.frequent.value) == frequent_words
    assert_matches_reference(
        perplexity.compute_perplexities(
            documents(spark, enumerate(EVALUATION_TEXTS)), hashed_model, passes=2
        ),
        textbook,
        EVALUATION_TEXTS,
    )


def test_identical_texts_have_identical_perplexity_across_partitions(spark, model):
    rows = [
        (0, EVALUATION_TEXTS[0]),
        *((doc_id, EVALUATION_TEXTS[doc_id % 5]) for doc_id in range(1, 60)),
    ]
    result_df = perplexity.compute_perplexities(
        documents(spark, rows).repartition(7, "doc_id"), model, passes=1
    )
    assert result_df.select("perplexity").distinct().count() == len(
        set(EVALUATION_TEXTS[:5])
    )


def test_perplexity_cutoff_applies_per_language_and_keeps_ties(spark, model):
    rows = [(doc_id, "w1 w1 " * 10 + "odd " * doc_id, "aa") for doc_id in range(10)]
    rows += [(doc_id, "w1 " + "odd " * doc_id, None) for doc_id in range(10, 15)]
    rows += [(doc_id, "all the same", "bb") for doc_id in range(15, 20)]
    classified_rows = perplexity.classify_by_perplexity(
        documents(spark, rows), model, keep_share=0.8
    ).collect()
    assert len(classified_rows) == 20 and {
        row.doc_id for row in classified_rows if not row.kept
    } == {8, 9, 14}


def test_empty_input_returns_no_rows(spark, model):
    assert perplexity.classify_by_perplexity(documents(spark, []), model).count() == 0
