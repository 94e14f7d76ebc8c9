"""Word-level language identification with a linear-chain conditional random field (CRF).

A word is a run of letters. Its affixes, character n-grams and lexicon membership give an emission score per language,
learned transitions link it to its neighbours, and forward-backward computes its marginals. A text can therefore switch
language at any word. Training needs only document-level labels: it splices passages into mixed-language sequences.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    compute_columns,
    lookup_sorted,
    owners,
    find_run_offsets,
    texts_to_byte_buffer,
)
from patronage.llm.columns import text_or_empty
from patronage.llm.learning import AdaGrad
from patronage.llm.steps import sample_balanced_by_label
from patronage.llm.words import (
    TokenizedTexts,
    extend_hash,
    hash_binary_values,
    tokenize_letter_runs,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_FEATURE_BITS = 18
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
_LEXICON_WORDS = 1000
_MEAN_SPAN_WORDS = 30
_TEXT_WORDS = 200
_BATCH_WORDS = 4000
_LANE_WORDS = 128
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, words: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log weights for hashed features and transitions, plus a lexicon mapping frequent words to their languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon_words: np.ndarray
    lexicon_entries: np.ndarray


def fit(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_rows: int = 4000,
    passage_chars: int = 600,
    epochs: int = 2,
) -> LanguageModel:
    """Train a language identification model on the rows with a non-null id and language.

    The sample is capped at ``max_rows`` rows, balanced across languages. Each row contributes a passage of
    ``passage_chars`` characters at a hash-derived offset. Training is deterministic for the same input rows.
    """
    labelled = docs.select(
        F.col(id_col).alias("id"),
        F.col(lang_col).cast("string").alias("label"),
        text_or_empty(text_col).alias("text"),
    ).dropna()
    label_counts = dict(
        labelled.groupBy("label").count().orderBy("label").take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {lang_col} holds more than {MAX_LANGUAGES} languages."
        )
    passages = []
    if label_counts:
        sampled_ids = F.broadcast(
            sample_balanced_by_label(
                labelled.select("id", "label"), label_counts, max_rows
            )
        )
        start = (
            F.pmod(
                F.xxhash64("id", "label"),
                F.greatest(F.length("text") - passage_chars, F.lit(1)),
            )
            + 1
        )
        passages_df = labelled.join(sampled_ids, "id", "left_semi").withColumn(
            "text", F.substring("text", start, passage_chars)
        )
        passages = passages_df.orderBy("id", "label", "text").take(max_rows)

    languages = list(label_counts)
    words = tokenize_letter_runs(pa.array([row.text for row in passages], pa.string()))
    labels = np.array([languages.index(row.label) for row in passages], np.int64)[
        owners(words.bounds)
    ]
    weights, transitions = (
        np.zeros((len(languages), size), np.float32)
        for size in (2**_FEATURE_BITS, len(languages))
    )
    model = LanguageModel(
        languages, weights, transitions, *_build_lexicon(words, labels)
    )
    _train(model, words, labels, epochs)
    return model


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus ``lang_pred``, ``score`` and ``spans`` for every row, including duplicates.

    The prediction is the language with the largest expected share of the text's words, and the score is that share.
    Ties go to the first language in code point order. Spans are runs of words in one language, each with its starting
    character offset. Text that is null or has no letters gets ``und``, 0 and no spans, as does all text if the model
    has no languages. ``keep`` columns that share a name with an output column are overwritten.
    """
    slice_bytes = SLICE_BYTES * 2 // max(4, len(model.languages))
    return compute_columns(
        docs,
        text_or_empty(text_col),
        keep,
        _PREDICTION_SCHEMA,
        partial(_predict_languages, model),
        slice_bytes,
    )


def compute_chain_marginals(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward over concatenated chains and return per-word marginals and expected transition counts.

    ``scores`` has a row of log potentials for each word, and ``starts`` marks the first word of each chain.
    """
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    transition_factors = np.exp(transitions - transitions.max())
    forward = _compute_forward_messages(emissions, transition_factors, starts)
    backward = _compute_forward_messages(
        emissions[::-1], transition_factors.T, np.roll(starts, -1)[::-1]
    )[::-1]
    forward_beliefs = forward * emissions
    backward_beliefs = backward * emissions
    backward_beliefs /= np.einsum("ij,ij->i", forward, backward_beliefs)[:, None]
    prev_beliefs = (
        forward_beliefs[:-1]
        * (~starts[1:] / np.einsum("ij->i", forward_beliefs[:-1]))[:, None]
    )
    return forward * backward_beliefs, transition_factors * (
        prev_beliefs.T @ backward_beliefs[1:]
    )


def _compute_forward_messages(
    emissions: np.ndarray, transition_factors: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Compute the message that each word receives from the preceding words in its chain.

    The words are split into lanes that are processed in parallel. Each lane is rerun with the previous lane's outgoing
    message until convergence. The influence of distant words decays quickly, so a few sweeps give the sequential result.
    """
    num_words, num_labels = emissions.shape
    padding = -num_words % _LANE_WORDS
    emissions = np.pad(emissions, [(0, padding), (0, 0)], constant_values=1)
    emissions = np.ascontiguousarray(
        emissions.reshape(-1, _LANE_WORDS, num_labels).transpose(1, 2, 0)
    )
    starts = np.ascontiguousarray(
        np.pad(starts, (0, padding), constant_values=True).reshape(-1, _LANE_WORDS).T
    )
    messages = np.empty_like(emissions)
    lane_inputs = np.ones_like(emissions[0])
    while True:
        message = lane_inputs
        for position in range(_LANE_WORDS):
            messages[position] = np.where(starts[position], 1, message)
            belief = messages[position] * emissions[position]
            message = transition_factors.T @ (belief / belief.sum(axis=0))
        next_inputs = np.roll(message, 1, axis=1)
        if np.allclose(next_inputs, lane_inputs, rtol=1e-5, atol=0, equal_nan=True):
            return messages.transpose(2, 0, 1).reshape(-1, num_labels)[:num_words]
        lane_inputs = next_inputs


def _extract_features(
    model: LanguageModel, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram features starting at each character, the word-level features, and the word offsets."""
    data, offsets = texts_to_byte_buffer(vocabulary)
    chars = data.view(np.uint32)
    offsets = offsets // 4
    lengths = np.diff(offsets)
    remaining_chars = offsets[1:][owners(offsets)] - np.arange(len(chars))

    def hash_ngrams(
        seed: int,
        starts: np.ndarray,
        direction: int,
        available_chars: np.ndarray,
        max_n: int,
    ) -> list[np.ndarray]:
        hashes = [np.uint64(seed << 32)]
        for step in range(max_n):
            hashes.append(
                extend_hash(
                    hashes[-1],
                    chars.take(starts + direction * step, mode="clip")
                    * (available_chars > step),
                )
            )
        return hashes[1:]

    word_hashes = hash_binary_values(vocabulary)
    ngrams = hash_ngrams(1, np.arange(len(chars)), 1, remaining_chars, _LONGEST_GRAM)
    prefixes = hash_ngrams(2, offsets[:-1], 1, lengths, _LONGEST_AFFIX)
    suffixes = hash_ngrams(3, offsets[1:] - 1, -1, lengths, _LONGEST_AFFIX)
    word_features = [
        *prefixes,
        *suffixes,
        word_hashes,
        lookup_sorted(model.lexicon_words, model.lexicon_entries, word_hashes),
    ]
    return (
        *(
            (np.stack(group) >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
            for group in (ngrams, word_features)
        ),
        offsets,
    )


def _score_words(
    model: LanguageModel,
    char_features: np.ndarray,
    word_features: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    language_scores = [
        np.add.reduceat(weights[char_features].sum(axis=0), offsets[:-1])
        + weights[word_features].sum(axis=0)
        for weights in model.weights
    ]
    return np.stack(language_scores, axis=1)


def _build_lexicon(
    words: TokenizedTexts, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each language's most frequent words, and a hash of each word's set of languages."""
    entries = np.zeros(len(words.distinct), np.uint64)
    for label in np.unique(labels):
        counts = np.bincount(words.tokens[labels == label])
        top_words = np.argsort(-counts, kind="stable")[
            : min(_LEXICON_WORDS, np.count_nonzero(counts > 2))
        ]
        entries[top_words] = extend_hash(entries[top_words], np.uint64(label + 1))
    hashes = hash_binary_values(words.distinct)[entries != 0]
    return np.sort(hashes), entries[entries != 0][np.argsort(hashes)]


def _train(
    model: LanguageModel, words: TokenizedTexts, labels: np.ndarray, epochs: int
) -> None:
    """Maximise the likelihood of the labels on sequences spliced from random spans, redrawn in each epoch."""
    rng = np.random.default_rng(0)
    num_languages = len(model.languages)
    weight_optimizer = AdaGrad(model.weights, 0.1)
    transition_optimizer = AdaGrad(model.transitions, 0.5)
    for _ in range(epochs):
        span_ids = np.cumsum(rng.random(len(labels)) < 1 / _MEAN_SPAN_WORDS) + owners(
            words.bounds
        )
        order = np.argsort(
            rng.permutation(span_ids.max(initial=0) + 1)[span_ids], kind="stable"
        )
        for batch_start in range(0, len(order), _BATCH_WORDS):
            batch = order[batch_start : batch_start + _BATCH_WORDS]
            vocab_ids, tokens = np.unique(words.tokens[batch], return_inverse=True)
            char_features, word_features, offsets = _extract_features(
                model, words.distinct.take(vocab_ids)
            )
            starts, targets = (
                np.arange(len(batch)) % _TEXT_WORDS == 0,
                np.eye(num_languages)[labels[batch]],
            )
            scores = _score_words(model, char_features, word_features, offsets)[tokens]
            marginals, expected_counts = compute_chain_marginals(
                scores, model.transitions, starts
            )

            residuals = np.stack(
                [np.bincount(tokens, column) for column in (targets - marginals).T]
            )
            features = np.concatenate([*char_features, *word_features])
            word_idx = np.concatenate(
                [
                    *[owners(offsets)] * len(char_features),
                    *[np.arange(len(vocab_ids))] * len(word_features),
                ]
            )
            weight_optimizer.ascend_columns(features, residuals[:, word_idx])
            transition_optimizer.ascend(
                (targets[:-1] * ~starts[1:, None]).T @ targets[1:] - expected_counts
            )


def _predict_languages(model: LanguageModel, texts: pa.Array) -> list[pa.Array]:
    label_names = pa.array([*model.languages, UNDETERMINED])
    words = tokenize_letter_runs(
        texts if model.languages else pa.repeat("", len(texts))
    )
    rows = owners(words.bounds)
    word_counts = np.diff(words.bounds)
    marginals = np.zeros((0, len(label_names)))
    if len(rows):
        scores = _score_words(model, *_extract_features(model, words.distinct))[
            words.tokens
        ]
        marginals, _ = compute_chain_marginals(
            scores, model.transitions, np.diff(rows, prepend=-1) != 0
        )

    shares = np.stack(
        [np.bincount(rows, column, len(texts)) for column in marginals.T]
    ) / word_counts.clip(min=1)
    predicted = np.where(word_counts > 0, shares.argmax(axis=0), len(model.languages))
    labels = marginals.argmax(axis=1)
    run_offsets = find_run_offsets(rows, labels)
    fields = [
        words.places[run_offsets[:-1]],
        np.diff(run_offsets),
        label_names.take(labels[run_offsets[:-1]]),
    ]
    spans = to_list_array(
        pa.StructArray.from_arrays(fields, ["start", "words", "lang"]),
        run_offsets.searchsorted(words.bounds),
    )
    return [label_names.take(predicted), pa.array(shares.max(axis=0).clip(0, 1)), spans]
