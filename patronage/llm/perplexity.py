"""Score text quality by perplexity under an interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998).

Let ``gamma`` be a context's backoff weight (the probability mass reserved by its discounts), and ``ratio`` an n-gram's
discounted count divided by the sum of those discounts. Then

    P(w | u v) = gamma(u v) * (ratio(u v w) + gamma(v) * (ratio(v w) + P(w)))
               = gamma(u v) * gamma(v) * P(w) * (1 + ratio(v w) / P(w)) * (1 + ratio(u v w) / P(w | v))

A text's surprisal is therefore a sum with one term per unigram, bigram and trigram. Counts are sharded by bigram,
which avoids skew from frequent words and bounds the entries per shard key by the vocabulary size.

Every word in the training corpus is kept in the vocabulary, with its hash as its code. The most frequent words use
short codes instead, purely to save space, and their terms are broadcast because nearly every shard needs them. The
terms of all other words are stored in the sharded table.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.llm.batches import (
    lengths_to_offsets,
    lookup_sorted,
    owners,
    find_run_offsets,
    slices,
)
from patronage.llm.blocks import merge_and_sort, pack_blocks, summed, unpack_blocks
from patronage.llm.columns import text_or_empty
from patronage.llm.shards import BLOCK_BYTES_PER_BATCH, LookupBatch, join_shards
from patronage.llm.steps import store, materialize_with_metrics
from patronage.llm.words import extend_hash, hash_words
from patronage.operators.groups import get_shuffle_partitions
from patronage.operators.joins import null_safe_join
from patronage.sources.scratch import drop_materialized

_NO_WORD, _BEGIN, _END, _FIRST_WORD = range(4)
# Three short codes fit into one key. The number of words with a short code does not affect results.
_SHORT_CODE_BITS = 18
_SHORT_CODE_MASK = 2**_SHORT_CODE_BITS - 1
_FREQUENT_WORDS = 2**_SHORT_CODE_BITS - _FIRST_WORD
_TOKENS_PER_SHARD = 1_000_000
_MIN_SHARDS = 64
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_COUNT_OF_COUNTS_COLUMNS = ("once", "twice", "thrice", "four_times")
_TABLE_SCHEMA = "shard long, part long, block binary"
# Record types in the ``part`` column. Trigrams and contexts hold a count and the number of words that follow the
# context 1, 2 and 3+ times. Totals hold a shard's token count and its trigram count-of-counts for 1 to 4.
# Words hold the counts below for each rare word (no short code) that is in a shard's bigrams or is routed to it.
_TRIGRAMS, _CONTEXTS, _TOTALS, _WORDS = range(4)
_WORD_COUNT_COLUMNS = ("leaders", "total", "followers", "once", "twice")
# Log probabilities are summed as fixed-point integers, so identical texts tie exactly regardless of partitioning.
_UNITS_PER_NAT = 2**20
_BINS_PER_NAT = 1000


@dataclass(frozen=True)
class _NgramEncoding:
    """Maps words to codes, n-grams to keys and bigrams to shards. ``frequent`` lists the hashes with short codes."""

    frequent: Broadcast[pd.Index]
    shards: int

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the codes (3 x N) and text index of the trigram ending at each word and end-of-text marker."""
        hashes, offsets = hash_words(texts)
        indices = self.frequent.value.get_indexer(hashes.view(np.int64))
        codes = np.where(indices < 0, hashes.view(np.int64), indices + _FIRST_WORD)
        ngrams = np.empty((3, len(codes) + len(texts)), np.int64)
        ngrams[2], offsets = np.insert(codes, offsets[1:], _END), offsets + np.arange(
            len(offsets)
        )
        for row in (1, 0):
            ngrams[row, 1:] = ngrams[row + 1, :-1]
            ngrams[row, offsets[:-1]] = _BEGIN
        return ngrams, owners(offsets)

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's shard, based on a hash of its last two words."""
        return (_hash(ngrams[-2:]) >> np.uint64(32)).view(np.int64) % self.shards

    def keys(self, ngrams: np.ndarray) -> np.ndarray:
        """Bit-pack each n-gram's short codes, or use a negative hash in its shard's range if it has a rare word."""
        first, middle, last = [*[_NO_WORD] * (3 - len(ngrams)), *ngrams]
        keys = (middle << _SHORT_CODE_BITS | last) << _SHORT_CODE_BITS | first
        hashed = np.flatnonzero(_has_rare_word(ngrams))
        width = 2**63 // self.shards
        keys[hashed] = ~(
            self.shard_of(ngrams[:, hashed]) * width
            + _hash(ngrams[:, hashed]).view(np.int64) % width
        )
        return keys

    def shard_of_key(self, keys: np.ndarray) -> np.ndarray:
        bigrams = np.array(
            [keys >> 2 * _SHORT_CODE_BITS, keys >> _SHORT_CODE_BITS & _SHORT_CODE_MASK]
        )
        return np.where(
            keys < 0, ~keys // (2**63 // self.shards), self.shard_of(bigrams)
        )


@dataclass(frozen=True)
class _UnigramStats:
    """Lower-order statistics: counts of ``frequent`` words indexed by code, and the ``unseen`` word probability."""

    frequent: Broadcast[np.ndarray]
    unigram_discounts: np.ndarray
    bigram_discounts: np.ndarray
    pairs: int
    unseen: float

    def in_shard(self, blocks: Sequence[pa.Array]) -> tuple[np.ndarray, ...]:
        """Return sorted codes, probabilities, gammas and discount mass for a shard's words and all frequent words."""
        rare = _unpack_records(blocks, 1 + len(_WORD_COUNT_COLUMNS))
        frequent = self.frequent.value
        words, indices = np.unique(
            np.append(np.arange(frequent.shape[1]), rare[0]), return_index=True
        )
        predecessors, total, followers, once, twice = np.hstack([frequent, rare[1:]])[
            :, indices
        ]
        probs = (predecessors - self.unigram_discounts[predecessors.clip(max=3)]) / max(
            self.pairs, 1
        ) + self.unseen
        discount_mass = np.where(
            total > 0,
            self.bigram_discounts[1:] @ [once, twice, followers - once - twice],
            1,
        )
        return words, probs, discount_mass / total.clip(min=1), discount_mass


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. Its n-gram ``counts`` are stored in a sharded table until the application exits."""

    coding: _NgramEncoding
    word_terms: _UnigramStats
    trigram_discounts: np.ndarray
    shard_tokens: np.ndarray
    counts: DataFrame


def fit(train_docs: DataFrame, *, text_col: str = "text") -> KneserNeyModel:
    """Train a model on a trusted corpus, without sampling or pruning. Empty input yields a uniform model.

    Text is split on ASCII whitespace and only A to Z are lowercased; null text has no words.
    Words are compared by a 64-bit hash, and n-grams containing a rare word by a 63-bit hash.
    """
    texts = train_docs.select(text_or_empty(text_col).alias("text"))
    coding = _build_ngram_encoding(texts)

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = np.empty((4, 0), np.int64)
        for batch in slices(batches, "block", 4 * BLOCK_BYTES_PER_BATCH):
            merged = _merge_trigram_counts(
                np.hstack([merged, _unpack_records([batch["block"]], 4)])
            )
        return _count_followers(coding, merged[:3], merged[3])

    by_context = texts.mapInArrow(
        partial(_count_trigrams, coding), _TABLE_SCHEMA
    ).groupBy("shard")
    counts = store(by_context.applyInArrow(aggregate_shard, _TABLE_SCHEMA))
    totals, trigrams = (
        counts.where(F.col("part") == part) for part in (_TOTALS, _TRIGRAMS)
    )
    _, shards, tokens, *count_of_counts = unpack_blocks(
        totals.toArrow()["block"].combine_chunks(), values=5
    )
    unigram_stats, rare_words = _compute_unigram_stats(trigrams, coding)
    discounts = _estimate_discounts([per_shard.sum() for per_shard in count_of_counts])
    shard_tokens = np.bincount(shards, tokens, coding.shards)
    return KneserNeyModel(
        coding, unigram_stats, discounts, shard_tokens, counts.union(rare_words)
    )


def compute_perplexities(
    docs: DataFrame,
    model: KneserNeyModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    passes: int = 6,
) -> DataFrame:
    """Return each document's id, ``n_words`` and ``perplexity`` over all its words and the end-of-text marker.

    Null or empty text is scored on the end marker alone. Duplicate rows and rows with a null id are dropped, and empty
    input yields an empty result. Each of the ``passes`` scans the texts and joins them to a subset of the shards, so
    more passes use less scratch space without changing the result.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    ).where("id IS NOT NULL")
    schema = StructType(
        [texts.schema["id"], *StructType.fromDDL("n_words long, surprisal long")]
    )
    # Replicate each shard in proportion to its token count. This mitigates skew from very frequent bigrams and spreads
    # a large corpus across the whole cluster even if the model is small.
    num_tasks = get_shuffle_partitions(docs.sparkSession)
    shares = model.shard_tokens / max(model.shard_tokens.sum(), 1)
    replica_offsets = lengths_to_offsets(
        np.rint(shares * max(num_tasks, len(shares))).astype(np.int64).clip(min=1)
    )
    replicas = docs.sparkSession.createDataFrame(
        pa.table({"shard": owners(replica_offsets), "copy": range(replica_offsets[-1])})
    )

    pass_results = []
    for start, end in pairwise(
        sorted({pass_index * len(shares) // passes for pass_index in range(passes + 1)})
    ):
        pass_counts = model.counts.where(F.col("shard").between(start, end - 1)).join(
            F.broadcast(replicas), "shard"
        )
        table = pass_counts.selectExpr("copy AS shard", "part", "block")
        num_replicas = int(replica_offsets[end] - replica_offsets[start])
        scoring = _ScoringJoin(
            model.coding,
            model.word_terms,
            model.trigram_discounts,
            range(start, end),
            replica_offsets,
        )
        partial_sums = store(
            join_shards(texts, scoring, min(num_tasks, num_replicas), schema, table)
        )
        pass_results.append(partial_sums.withColumn("turn", F.lit(start)))
    deduplicated = (
        reduce(DataFrame.union, pass_results)
        .repartition("id")
        .dropDuplicates(["id", "turn"])
    )
    perplexity = (
        F.exp(F.sum("surprisal") / _UNITS_PER_NAT / (F.max("n_words") + 1))
        / model.word_terms.unseen
    )
    totals = deduplicated.groupBy("id").agg(
        F.max("n_words").alias("n_words"), perplexity.alias("perplexity")
    )
    return totals.withColumnRenamed("id", id_col)


def classify_by_perplexity(
    docs: DataFrame,
    model: KneserNeyModel,
    *,
    keep_share: float = 0.9,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Run :func:`compute_perplexities` and add the language, a per-language ``threshold`` and a ``kept`` flag.

    The threshold is the ``keep_share`` quantile over all documents in the language. It is estimated from a histogram
    with 0.1% wide bins and rounded up, so all ties are kept. A null language forms its own group.
    """
    if not 0 < keep_share <= 1:
        raise ValueError("The share to keep must be above 0 and at most 1.")
    languages = docs.groupBy(id_col).agg(F.min(lang_col).alias(lang_col))
    scored = store(
        compute_perplexities(docs, model, id_col=id_col, text_col=text_col).join(
            languages, id_col
        )
    )
    bins = scored.groupBy(
        lang_col, F.round(F.log("perplexity") * _BINS_PER_NAT).alias("bin")
    )
    histogram = bins.agg(
        F.count("*").alias("documents"), F.max("perplexity").alias("top")
    )
    lang_window = Window.partitionBy(lang_col)
    cumulative_share = F.sum("documents").over(lang_window.orderBy("bin")) / F.sum(
        "documents"
    ).over(lang_window)
    upper_bins = histogram.withColumn("share", cumulative_share).where(
        F.col("share") >= keep_share
    )
    thresholds = store(
        upper_bins.groupBy(lang_col).agg(F.min("top").alias("threshold"))
    )
    with_threshold = null_safe_join(scored, thresholds, [lang_col], "inner")
    return with_threshold.withColumn("kept", F.col("perplexity") <= F.col("threshold"))


def _build_ngram_encoding(texts: DataFrame) -> _NgramEncoding:
    """Assign short codes by descending frequency so keys compress well, and size the shard count to the corpus."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, frequencies = np.unique(
                hash_words(batch["text"])[0].view(np.int64), return_counts=True
            )
            yield pa.record_batch({"word": words, "n": frequencies})

    totals = (
        texts.mapInArrow(count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    counts, metrics = materialize_with_metrics(totals, tokens=F.sum("n"))
    # The unpartitioned window only processes one row per distinct count.
    histogram = (
        counts.groupBy("n")
        .count()
        .withColumn("words", F.sum("count").over(Window.orderBy(F.desc("n"))))
    )
    min_count = (
        histogram.where(F.col("words") <= _FREQUENT_WORDS).agg(F.min("n")).scalar()
    )
    top_words = (
        counts.where(F.col("n") >= min_count)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    drop_materialized(counts)
    num_shards = max(
        _MIN_SHARDS, math.ceil((metrics["tokens"] or 0) / _TOKENS_PER_SHARD)
    )
    return _NgramEncoding(
        texts.sparkSession.sparkContext.broadcast(
            pd.Index(top_words["word"].to_numpy())
        ),
        num_shards,
    )


def _hash(ngrams: np.ndarray) -> np.ndarray:
    """Hash each n-gram. Left-padding with ``_NO_WORD`` does not change the hash."""
    return reduce(extend_hash, ngrams.view(np.uint64), np.uint64(0))


def _has_rare_word(ngrams: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(ngrams) >> _SHORT_CODE_BITS != 0


def _pack_table_rows(
    part: int, shards: np.ndarray, keys: np.ndarray, *values: np.ndarray
) -> pa.RecordBatch:
    shards, blocks = pack_blocks(shards, keys, *values)
    return pa.record_batch(
        {"shard": shards, "part": np.full(len(shards), part), "block": blocks}
    )


def _unpack_records(blocks: Sequence[pa.Array], width: int) -> np.ndarray:
    """Unpack blocks of records with ``width`` fields into an array with one row per field."""
    return np.hstack(
        [
            np.empty((width, 0), np.int64),
            *(unpack_blocks(chunk, values=width - 1)[1:] for chunk in blocks),
        ]
    )


def _merge_trigram_counts(counted: np.ndarray) -> np.ndarray:
    """Sort trigrams and sum the counts of duplicates. Input and output have three rows of codes and one of counts."""
    counted = counted.take(np.lexsort(counted[2::-1]), axis=1)
    starts = find_run_offsets(*counted[:3])[:-1]
    return np.vstack(
        [counted[:3].take(starts, axis=1), np.add.reduceat(counted[3], starts)]
    )


def _count_trigrams(
    coding: _NgramEncoding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial trigram counts for each batch slice, sharded by context (the first two words)."""
    for batch in slices(batches, "text"):
        trigrams, rows = coding.trigrams(batch["text"])
        counted = _merge_trigram_counts(np.vstack([trigrams, np.ones_like(rows)]))
        yield _pack_table_rows(_TRIGRAMS, coding.shard_of(counted[:2]), *counted)


def _count_followers(
    coding: _NgramEncoding, trigrams: np.ndarray, counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's contexts and totals, which stay in that shard, and its trigrams resharded by suffix bigram."""
    offsets = find_run_offsets(*trigrams[:2])
    contexts = trigrams[:2, offsets[:-1]]
    starts = offsets[:-1]
    followers = [
        np.add.reduceat(counts.clip(max=3) == freq, starts, dtype=np.int32)
        for freq in (1, 2, 3)
    ]
    yield _pack_table_rows(
        _CONTEXTS,
        coding.shard_of(contexts),
        *contexts,
        np.add.reduceat(counts, starts),
        *followers,
    )

    shard = coding.shard_of(contexts[:, :1])
    count_of_counts = np.bincount(counts.clip(max=5), minlength=5)[1:5]
    yield _pack_table_rows(
        _TOTALS, shard, shard, counts.sum(keepdims=True), *count_of_counts[:, None]
    )

    context_followers = (
        np.repeat(follower_counts, np.diff(offsets)) for follower_counts in followers
    )
    yield _pack_table_rows(
        _TRIGRAMS, coding.shard_of(trigrams), *trigrams, counts, *context_followers
    )


def _estimate_discounts(count_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams seen one to four times."""
    if all(count_of_counts):
        scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimates = [
            freq
            - (freq + 1) * scale * count_of_counts[freq] / count_of_counts[freq - 1]
            for freq in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0.0, *estimates])
    return np.array([0.0, *_FALLBACK_DISCOUNTS])


def _derive_bigrams(
    coding: _NgramEncoding, trigrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's distinct suffix bigrams, each trigram's bigram index, and each bigram's continuation count."""
    keys = coding.keys(trigrams[1:])
    _, indices, inverse, continuations = np.unique(
        keys, return_index=True, return_inverse=True, return_counts=True
    )
    return trigrams[1:].take(indices, axis=1), inverse, continuations


def _count_continuations(coding: _NgramEncoding, shard: pa.Table) -> pa.Table:
    blocks = [
        batch["block"]
        for batch in slices(shard.to_batches(), "block", BLOCK_BYTES_PER_BATCH)
    ]
    bigrams, _, counts = _derive_bigrams(coding, _unpack_records(blocks, 7)[:3])
    words, inverse = np.unique(bigrams.ravel(), return_inverse=True)
    first, second = inverse.reshape(2, -1)
    bincount = partial(np.bincount, minlength=len(words))
    count_of_counts = {
        name: bincount(first[counts == freq])
        for freq, name in enumerate(_COUNT_OF_COUNTS_COLUMNS, 1)
    }
    totals = {
        "followers": bincount(first),
        "total": bincount(first, counts).astype(np.int64),
        "leaders": bincount(second),
    }
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(words)),
            "word": words,
            **count_of_counts,
            **totals,
        }
    )


def _compute_unigram_stats(
    trigrams: DataFrame, coding: _NgramEncoding
) -> tuple[_UnigramStats, DataFrame]:
    """Return the unigram statistics shared by all shards, and the sharded table rows for rare words."""

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    count_cols = [*_COUNT_OF_COUNTS_COLUMNS, "followers", "total", "leaders"]
    is_rare = ~F.col("word").between(0, _SHORT_CODE_MASK)
    schema = ", ".join(f"{name} long" for name in ["shard", "word", *count_cols])
    per_shard = trigrams.groupBy("shard").applyInArrow(
        lambda shard: _count_continuations(coding, shard), schema
    )
    shards = F.collect_list(F.when(is_rare, F.col("shard"))).alias("shards")
    words, metrics = materialize_with_metrics(
        per_shard.groupBy("word").agg(
            shards, *(F.sum(name).alias(name) for name in count_cols)
        ),
        vocabulary=F.count_if(~F.col("word").isin(_BEGIN, _END)),
        pairs=sum_or_zero(F.col("leaders")),
        words_more=F.count_if(F.col("leaders") > 2),
        **{
            f"words_{name}": F.count_if(F.col("leaders") == freq)
            for freq, name in enumerate(_COUNT_OF_COUNTS_COLUMNS, 1)
        },
        **{
            f"pairs_{name}": sum_or_zero(F.col(name))
            for name in _COUNT_OF_COUNTS_COLUMNS
        },
    )
    rare_words = store(
        words.where(is_rare).mapInArrow(
            partial(_shard_word_counts, coding), _TABLE_SCHEMA
        )
    )
    frequent_words = (
        words.where(~is_rare).select("word", *_WORD_COUNT_COLUMNS).toArrow()
    )
    drop_materialized(words)
    by_code = np.zeros(
        (len(_WORD_COUNT_COLUMNS), _FIRST_WORD + len(coding.frequent.value)), np.int64
    )
    by_code[:, frequent_words["word"].to_numpy()] = [
        frequent_words[name].to_numpy() for name in _WORD_COUNT_COLUMNS
    ]

    unigram_discounts, bigram_discounts = (
        _estimate_discounts(
            [metrics[f"{prefix}_{name}"] for name in _COUNT_OF_COUNTS_COLUMNS]
        )
        for prefix in ("words", "pairs")
    )
    # The unigram discount mass is distributed uniformly over the vocabulary, the end marker and the unseen word.
    discount_mass = unigram_discounts[1:] @ [
        metrics["words_once"],
        metrics["words_twice"],
        metrics["words_more"],
    ]
    unseen_prob = float(discount_mass / metrics["pairs"] if metrics["pairs"] else 1) / (
        metrics["vocabulary"] + 2
    )
    broadcast_counts = trigrams.sparkSession.sparkContext.broadcast(by_code)
    return (
        _UnigramStats(
            broadcast_counts,
            unigram_discounts,
            bigram_discounts,
            metrics["pairs"],
            unseen_prob,
        ),
        rare_words,
    )


def _shard_word_counts(
    coding: _NgramEncoding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each word's counts to its own shard and to every shard with a bigram containing it."""
    for batch in slices(batches, "shards", BLOCK_BYTES_PER_BATCH):
        records = np.array(
            [batch[name].to_numpy() for name in ("word", *_WORD_COUNT_COLUMNS)]
        )
        shards = np.append(
            coding.shard_of(records[:1]), batch["shards"].flatten().to_numpy()
        )
        replicas = np.repeat(
            records, batch["shards"].value_lengths().to_numpy(), axis=1
        )
        yield _pack_table_rows(_WORDS, shards, *np.hstack([records, replicas]))


@dataclass(frozen=True)
class _ScoringJoin:
    """Joins texts to the shards of one pass (``due``) and computes each text's partial surprisal.

    Surprisal is measured relative to a text of unseen words, so n-grams missing from the model contribute zero.
    """

    coding: _NgramEncoding
    terms: _UnigramStats
    discounts: np.ndarray
    due: range
    copy_bounds: np.ndarray

    def cut(
        self, docs: pa.RecordBatch
    ) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        ngrams, rows = self.coding.trigrams(docs["text"])
        header = pa.record_batch({"id": docs["id"], "n_words": np.bincount(rows) - 1})
        # Also look up a bigram of start markers per text, which only fetches the gammas of its initial contexts.
        lookups = [
            self._due_keys(
                np.full((2, len(docs)), _BEGIN), np.arange(len(docs), dtype=np.int32)
            )
        ]
        while len(ngrams):
            lookups.append(self._due_keys(ngrams, rows))
            # Shards derive lower-order n-grams from bit-packed keys. Hashed keys need separate lower-order lookups.
            hashed = np.flatnonzero(_has_rare_word(ngrams))
            ngrams = ngrams[1:].take(hashed, axis=1)
            rows = rows[hashed]
        return header, *merge_and_sort(lookups)

    def route(self, keys: np.ndarray, salt: int) -> np.ndarray:
        replica_by_shard = self.copy_bounds[:-1] + salt % np.diff(self.copy_bounds)
        return replica_by_shard[self.coding.shard_of_key(keys)]

    def answer(
        self, table: Mapping[int, list[pa.Array]], requests: Iterator[LookupBatch]
    ) -> Iterator[LookupBatch]:
        keys, terms = summed(
            (
                self.coding.keys(ngrams),
                np.rint(-np.log(factors) * _UNITS_PER_NAT).astype(np.int64),
            )
            for ngrams, factors in self._factors(table)
        )
        for request in requests:
            suffix_keys = (
                request.keys,
                request.keys & ~_SHORT_CODE_MASK,
                request.keys & _SHORT_CODE_MASK << _SHORT_CODE_BITS,
            )
            surprisal = lookup_sorted(keys, terms, request.keys)
            for higher_order, lower_order in pairwise(suffix_keys):
                is_implied = (request.keys >= 0) & (lower_order != higher_order)
                surprisal[is_implied] += lookup_sorted(
                    keys, terms, lower_order[is_implied]
                )
            yield request._replace(values=surprisal).summed()

    def gather(
        self,
        header: pa.RecordBatch,
        rows: np.ndarray,
        keys: np.ndarray,
        values: np.ndarray,
    ) -> pa.RecordBatch:
        totals = np.zeros(len(header), np.int64)
        np.add.at(totals, rows, values)
        return header.append_column("surprisal", pa.array(totals))

    def _due_keys(
        self, ngrams: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        shards = self.coding.shard_of(ngrams)
        selected = np.flatnonzero((self.due.start <= shards) & (shards < self.due.stop))
        return self.coding.keys(ngrams.take(selected, axis=1)), rows[selected]

    def _factors(
        self, table: Mapping[int, list[pa.Array]]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a shard's unigrams, contexts, bigrams and trigrams, each with its factor in a text's probability."""
        words, unigram_probs, gamma, discount_mass = self.terms.in_shard(table[_WORDS])
        yield words[None], unigram_probs / self.terms.unseen * gamma

        ngrams, (counts,), followers = np.split(
            _unpack_records(table[_CONTEXTS], 6), [2, 3]
        )
        yield ngrams, self.discounts[1:] @ followers / counts

        ngrams, (counts,), followers = np.split(
            _unpack_records(table[_TRIGRAMS], 7), [3, 4]
        )
        bigrams, bigram_indices, continuations = _derive_bigrams(self.coding, ngrams)
        middle, last = np.searchsorted(words, bigrams)
        ratios = (
            continuations - self.terms.bigram_discounts[continuations.clip(max=3)]
        ) / discount_mass[middle]
        yield bigrams, 1 + ratios / unigram_probs[last]

        bigram_probs = gamma[middle] * (ratios + unigram_probs[last])
        ratios = (counts - self.discounts[counts.clip(max=3)]) / (
            self.discounts[1:] @ followers
        )
        yield ngrams, 1 + ratios / bigram_probs[bigram_indices]
