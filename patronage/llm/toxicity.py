"""Compression-based toxicity scoring: flag windows that compress better with a toxic dictionary than a non-toxic one.

On raw text, random syllable matches outweigh the few bytes saved on a toxic word. Two steps remove that noise.
First, each word is replaced by two fixed-width hash codes, one for its stem and one for the full word, so that only
whole stems and words can match. Second, each Zstandard dictionary is trained on only the discriminative codes in its
class's texts, so that words common to both classes favor neither dictionary.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    compute_columns,
    owners,
)
from patronage.llm.columns import text_or_empty
from patronage.llm.steps import sample_balanced_by_label, store
from patronage.llm.words import extend_hash, hash_binary_values, tokenize_letter_runs
from patronage.sources.scratch import drop_materialized

WINDOW_WORDS = 64
_STEM_LETTERS = 5
_DICTIONARY_BYTES = 2**16
_CODES_PER_SAMPLE = 512
_LEVEL = 5
# Number of zero codes appended to each window. Without them, Zstandard would store barely compressible windows raw.
_PADDING = 8
# A code is discriminative if it is at least this many times as frequent in one class and its G-test gives p < 0.001.
_MIN_RATIO, _MIN_G = 8, 10.83
# Candidate window thresholds for calibration, in bytes saved.
_THRESHOLDS = (1, 3, 6, 9, 12, 18, 24, 36)
_RESULT_SCHEMA = "score double, n_windows long, suspect_windows array<long>"


@dataclass(frozen=True)
class ToxicityModel:
    """The non-toxic and toxic dictionaries, the suspect-window threshold in bytes saved, and logistic coefficients."""

    dictionaries: tuple[bytes, bytes]
    threshold: int
    coefficients: np.ndarray


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 6000,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels``; other labels are ignored.

    Training samples at most ``max_rows`` documents, half of them toxic if there are enough. The threshold and score
    are calibrated on a third of the sample, reweighted to the true class sizes, using dictionaries trained on the rest.
    The final dictionaries use the full sample. Unless both classes have examples, no window is ever flagged as suspect.

    Each dictionary is 64 KiB. They are trained on the 16,384 most discriminative codes, their combined capacity.
    """
    doc_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    class_sizes = {0: 0, 1: 0} | dict(doc_labels.groupBy("label").count().collect())
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    sampled = texts.join(
        F.broadcast(sample_balanced_by_label(doc_labels, class_sizes, max_rows)), "id"
    ).dropDuplicates(["id"])
    examples = store(
        compute_columns(
            sampled,
            F.col("text"),
            ["id", "label"],
            "codes array<long>",
            _encode_word_lists,
        )
    )

    is_calibration = F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(3)) == 0
    compute_savings = partial(
        _compute_savings_by_threshold,
        _train_dictionaries(examples.filter(~is_calibration)),
    )
    savings_schema = "words long, saved array<long>"
    savings = compute_columns(
        examples.filter(is_calibration),
        F.col("codes"),
        ["label"],
        savings_schema,
        compute_savings,
        2**19,
    )
    model = ToxicityModel(
        _train_dictionaries(examples),
        *_calibrate(sorted(savings.collect()), class_sizes),
    )
    drop_materialized(examples)
    return model


def score(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns with ``score``, ``n_windows`` and ``suspect_windows``, preserving duplicates.

    The text is split into zero-indexed windows of 64 words. The score estimates the probability that the text is toxic
    from the total and per-word bytes saved in its suspect windows. A text that is null or has no letters has no
    windows and scores the same as any text without suspect windows. Output columns replace same-named ``keep`` columns.
    """

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        codes, word_offsets = _encode_words(texts)
        savings, window_offsets = _compute_window_savings(
            model.dictionaries, codes, word_offsets
        )
        suspect_indices = np.flatnonzero(savings >= model.threshold)
        row_indices = owners(window_offsets)[suspect_indices]
        features = _build_features(
            np.bincount(row_indices, savings[suspect_indices], len(texts)),
            np.diff(word_offsets),
        )
        suspect_windows = to_list_array(
            suspect_indices - window_offsets[row_indices],
            np.searchsorted(suspect_indices, window_offsets),
        )
        return [
            pa.array(_sigmoid(features @ model.coefficients)),
            pa.array(np.diff(window_offsets)),
            suspect_windows,
        ]

    return compute_columns(
        docs,
        text_or_empty(text_col),
        keep,
        _RESULT_SCHEMA,
        score_batch,
        SLICE_BYTES // 2,
    )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a (stem code, word code) row for each word, and each text's offsets into those rows."""
    tokenized = tokenize_letter_runs(texts)
    stem_hashes = extend_hash(
        np.uint64(1),
        hash_binary_values(pc.binary_slice(tokenized.distinct, 0, 4 * _STEM_LETTERS)),
    )
    return (
        np.stack([stem_hashes, hash_binary_values(tokenized.distinct)], axis=1).view(
            np.int64
        )[tokenized.tokens],
        tokenized.bounds,
    )


def _encode_word_lists(texts: pa.Array) -> list[pa.Array]:
    codes, word_offsets = _encode_words(texts)
    return [to_list_array(codes.ravel(), 2 * word_offsets)]


def _compute_window_savings(
    dictionaries: Sequence[bytes], codes: np.ndarray, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes the toxic dictionary saves per window over the non-toxic one, and each text's window offsets."""
    window_offsets = lengths_to_offsets(-(-np.diff(word_offsets) // WINDOW_WORDS))
    positions = (
        np.arange(len(codes))
        + (window_offsets * WINDOW_WORDS - word_offsets)[owners(word_offsets)]
    )
    windows = np.zeros((window_offsets[-1], WINDOW_WORDS + _PADDING // 2, 2), np.int64)
    windows[positions // WINDOW_WORDS, positions % WINDOW_WORDS] = codes

    def compute_compressed_sizes(dictionary: bytes) -> np.ndarray:
        # Load as raw content so the two dictionaries differ only in their matches, not in their entropy tables.
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(level=_LEVEL)
        compress = zstandard.ZstdCompressor(level=_LEVEL, dict_data=zstd_dict).compress
        return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))

    non_toxic_sizes, toxic_sizes = map(compute_compressed_sizes, dictionaries)
    return non_toxic_sizes - toxic_sizes, window_offsets


def _compute_savings_by_threshold(
    dictionaries: Sequence[bytes], coded: pa.ListArray
) -> list[pa.Array]:
    word_counts = coded.value_lengths().to_numpy().astype(np.int64) // 2
    savings, window_offsets = _compute_window_savings(
        dictionaries,
        coded.flatten().to_numpy().reshape(-1, 2),
        lengths_to_offsets(word_counts),
    )
    bytes_saved = [
        np.bincount(
            owners(window_offsets), savings * (savings >= threshold), len(coded)
        )
        for threshold in _THRESHOLDS
    ]
    savings_matrix = np.stack(bytes_saved, axis=1).astype(np.int64)
    return [
        pa.array(word_counts),
        to_list_array(
            savings_matrix.ravel(), np.arange(len(coded) + 1) * len(_THRESHOLDS)
        ),
    ]


def _train_dictionaries(examples: DataFrame) -> tuple[bytes, bytes]:
    """Train the non-toxic and toxic dictionaries, padded to equal size so that both are searched in the same way."""
    samples = sorted(_select_discriminative_codes(examples).collect())

    def train(label: int) -> bytes:
        class_samples = [
            np.array(row.codes, np.int64).tobytes()
            for row in samples
            if row.label == label
        ]
        try:
            content = zstandard.train_dictionary(
                _DICTIONARY_BYTES, class_samples, k=64, d=8, split_point=1.0
            ).as_bytes()
        except zstandard.ZstdError:
            # Training fails with too few samples. In that case the raw samples fit in the dictionary.
            content = b"".join(class_samples)
        return content[-_DICTIONARY_BYTES:].rjust(_DICTIONARY_BYTES, b"\xff")

    return train(0), train(1)


def _select_discriminative_codes(examples: DataFrame) -> DataFrame:
    """Filter each example to its class's discriminative codes, preserving order, and split it into training samples."""
    class_sizes = {0: 0, 1: 0} | dict(examples.groupBy("label").count().collect())
    if not all(class_sizes.values()):
        return examples.limit(0)
    doc_codes = examples.select(
        "id", "label", F.posexplode(F.array_distinct("codes")).alias("place", "code")
    )
    counts = doc_codes.groupBy("code").agg(
        *(
            F.count_if(F.col("label") == label).alias(f"in_{label}")
            for label in class_sizes
        )
    )
    doc_frequency = F.col("in_0") + F.col("in_1")
    num_docs = sum(class_sizes.values())

    def g_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    g_statistic = sum(
        g_term(F.col(f"in_{label}"), doc_frequency * size / num_docs)
        + g_term(
            size - F.col(f"in_{label}"), (num_docs - doc_frequency) * size / num_docs
        )
        for label, size in class_sizes.items()
    )
    non_toxic_rate, toxic_rate = (
        F.col(f"in_{label}") / class_sizes[label] for label in (0, 1)
    )
    discriminative = counts.filter(
        (g_statistic >= _MIN_G)
        & (
            F.greatest(non_toxic_rate, toxic_rate)
            >= _MIN_RATIO * F.least(non_toxic_rate, toxic_rate)
        )
    )
    # Limit the codes to the combined capacity of the two dictionaries.
    top_codes = discriminative.orderBy(g_statistic.desc(), "code").limit(
        2 * _DICTIONARY_BYTES // 8
    )
    filtered = doc_codes.join(
        F.broadcast(
            top_codes.select(
                "code", (toxic_rate > non_toxic_rate).cast("int").alias("label")
            )
        ),
        ["code", "label"],
    )
    ordered_codes = F.sort_array(F.collect_list(F.struct("place", "code"))).code
    sequences = filtered.groupBy("id", "label").agg(ordered_codes.alias("codes"))
    chunks = sequences.withColumn(
        "start",
        F.explode(F.sequence(F.lit(1), F.size("codes"), F.lit(_CODES_PER_SAMPLE))),
    )
    return chunks.select(
        "id",
        "label",
        "start",
        F.slice("codes", "start", _CODES_PER_SAMPLE).alias("codes"),
    )


def _build_features(bytes_saved: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    saved_per_window = (
        bytes_saved * WINDOW_WORDS / np.maximum(word_counts, WINDOW_WORDS)
    )
    return np.stack(
        [np.ones(len(bytes_saved)), np.log1p(bytes_saved), np.log1p(saved_per_window)],
        axis=1,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _calibrate(
    calibration_rows: Sequence[tuple[int, int, list[int]]], class_sizes: dict[int, int]
) -> tuple[int, np.ndarray]:
    """Fit a logistic regression per window threshold, and return the lowest-loss threshold and its coefficients."""
    # Three synthetic examples act as a prior, so that savings still raise the score when there are very few rows.
    zero_savings = [0] * len(_THRESHOLDS)
    high_savings = [_THRESHOLDS[-1]] * len(_THRESHOLDS)
    prior = [
        (0, WINDOW_WORDS, zero_savings),
        (0, WINDOW_WORDS, zero_savings),
        (1, WINDOW_WORDS, high_savings),
    ]
    labels, word_counts, bytes_saved = map(np.array, zip(*calibration_rows, *prior))
    smoothed_sizes = np.array([class_sizes[0] + 2, class_sizes[1] + 1])
    weights = (
        smoothed_sizes / smoothed_sizes.sum() * len(labels) / np.bincount(labels)
    )[labels]

    def fit_logistic(
        features: np.ndarray, l2_penalty: float = 0.1
    ) -> tuple[float, np.ndarray]:
        coefficients = np.zeros(features.shape[1])
        step = np.ones(features.shape[1])
        # Using an upper bound on the Hessian guarantees that every step lowers the loss.
        inverse_bound = np.linalg.inv(
            (features.T * weights) @ features / 4
            + l2_penalty * np.eye(features.shape[1])
        )
        while np.abs(step).max() > 1e-4:
            residuals = weights * (labels - _sigmoid(features @ coefficients))
            step = inverse_bound @ (features.T @ residuals - l2_penalty * coefficients)
            coefficients += step
        return (
            weights @ np.logaddexp(0, (1 - 2 * labels) * (features @ coefficients)),
            coefficients,
        )

    fits = [
        fit_logistic(_build_features(column, word_counts)) for column in bytes_saved.T
    ]
    best_index = int(np.argmin([loss for loss, _ in fits]))
    return _THRESHOLDS[best_index], fits[best_index][1]
