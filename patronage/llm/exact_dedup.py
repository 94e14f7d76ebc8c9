"""Exact text deduplication using composable polynomial fingerprints with byte-for-byte verification."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.batches import slices, texts_to_byte_buffer
from patronage.llm.columns import collapse_white_space, text_or_empty
from patronage.llm.steps import store
from patronage.operators.joins import salted_join

# The two largest primes below 2**31. With these, the sum of terms for a 16 MB chunk fits in 64 bits.
PRIMES = (2_147_483_647, 2_147_483_629)
MAX_CHUNK_BYTES = 2**24
_HASH_BASE = 1_000_000_007
# Duplicate groups are verified in partitions of about this size, each with its own copy of the canonical text.
_COPIES_PER_PART = 128


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = 2**16,
    primes: Sequence[int] = PRIMES,
) -> DataFrame:
    """Return each document's id, ``keep_id`` (its group's canonical document), ``group_size`` and ``kept`` flag.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space; null is treated as
    an empty string. The smallest id in each group is kept. Duplicate rows count once, rows with a null id are dropped,
    and empty input gives an empty result.

    Fingerprints only identify candidate groups. Members are compared with the canonical document chunk by chunk, and
    hash collisions are regrouped, so the result is exact for any choice of ``primes``.
    """
    texts = _select_texts(docs, id_col, text_col)
    pending = store(_fingerprint_texts(texts, chunk_bytes, primes))
    resolved = []
    while True:
        groups = pending.groupBy("fingerprint").agg(
            F.min("id").alias("keep_id"), F.count("*").alias("size")
        )
        candidates = store(
            salted_join(
                pending, store(groups.filter("size > 1")), "fingerprint", "left"
            )
        )
        collisions = store(
            _find_hash_collisions(
                candidates.filter("id != keep_id"), texts, chunk_bytes
            )
        )
        confirmed = candidates.join(collisions, "id", "left_anti")
        resolved.append(
            confirmed.select("id", F.coalesce("keep_id", "id").alias("keep_id"))
        )
        if collisions.isEmpty():
            break
        pending = store(pending.join(collisions, "id", "left_semi"))

    members = store(reduce(DataFrame.union, resolved))
    duplicate_counts = members.filter("id != keep_id").groupBy("keep_id").count()
    return salted_join(members, store(duplicate_counts), "keep_id", "left").select(
        F.col("id").alias(id_col),
        "keep_id",
        (F.coalesce("count", F.lit(0)) + 1).alias("group_size"),
        (F.col("id") == F.col("keep_id")).alias("kept"),
    )


def compute_fingerprints(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = 2**16,
) -> DataFrame:
    """Return each document's id and the ``fingerprint`` of its normalized text, which is independent of chunk size.

    A fingerprint contains the byte length and, for each prime, the sum of ``byte[i] * base ** i`` modulo that prime.
    """
    return _fingerprint_texts(
        _select_texts(docs, id_col, text_col), chunk_bytes, PRIMES
    ).withColumnRenamed("id", id_col)


def _select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    ).filter("id IS NOT NULL")


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode each normalized text into rows of ``index`` and binary ``chunk``. An empty text yields one chunk."""
    text_bytes = F.explode(F.array(collapse_white_space(F.col("text")).cast("binary")))
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("bytes"), F.lit(1)), F.lit(chunk_bytes)
    )
    chunks = F.transform(starts, lambda start: F.substring("bytes", start, chunk_bytes))
    other_cols = [name for name in texts.columns if name != "text"]
    return texts.withColumn("bytes", text_bytes).select(
        *other_cols, F.posexplode(chunks).alias("index", "chunk")
    )


def _fingerprint_texts(
    texts: DataFrame, chunk_bytes: int, primes: Sequence[int]
) -> DataFrame:
    if not 0 < chunk_bytes <= MAX_CHUNK_BYTES or max(primes) >= 2**31:
        raise ValueError(
            f"Chunks must hold 1 to {MAX_CHUNK_BYTES} bytes, and the primes must be below 2**31."
        )
    terms = [f"term_{prime}" for prime in primes]

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = np.stack(
            [_compute_modular_powers(chunk_bytes, prime) for prime in primes]
        )
        for batch in slices(batches, "chunk"):
            data, offsets = texts_to_byte_buffer(batch.column("chunk"))
            hashes = (
                np.array(
                    [
                        powers[:, : len(chunk)] @ chunk
                        for chunk in np.split(data, offsets[1:-1])
                    ]
                )
                % primes
            )
            indices, inverse = np.unique(batch.column("index"), return_inverse=True)
            shifts = np.array(
                [
                    [
                        pow(_HASH_BASE, int(index) * chunk_bytes, prime)
                        for prime in primes
                    ]
                    for index in indices
                ]
            )
            columns = [
                batch["id"],
                batch["index"],
                np.diff(offsets),
                *(hashes * shifts[inverse] % primes).T,
            ]
            yield pa.record_batch(columns, names=["id", "index", "length", *terms])

    # Hash single-chunk texts without shuffling them. Repartition the chunks of longer texts across the cluster.
    is_long = F.octet_length("text") > chunk_bytes
    long_text_chunks = _split_into_chunks(
        texts.filter(is_long), chunk_bytes
    ).repartition("id", "index")
    chunks = _split_into_chunks(texts.filter(~is_long), chunk_bytes).union(
        long_text_chunks
    )
    schema = chunks.select(
        "id",
        "index",
        *(F.lit(None).cast("long").alias(name) for name in ["length", *terms]),
    ).schema
    hashed = (
        chunks.mapInArrow(hash_chunks, schema.toNullable()).repartition("id").distinct()
    )
    sums = (F.sum(term) % prime for term, prime in zip(terms, primes))
    return hashed.groupBy("id").agg(
        F.concat_ws(":", F.sum("length"), *sums).alias("fingerprint")
    )


def _compute_modular_powers(count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(_HASH_BASE, len(powers), prime) % prime]
        )
    return powers[:count]


def _find_hash_collisions(
    candidates: DataFrame, texts: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the ids of candidate duplicates that differ from their canonical document in any chunk."""
    salt = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / _COPIES_PER_PART)).alias(
        "part"
    )
    members = candidates.select(
        "keep_id", salt, F.explode(F.array("id", "keep_id")).alias("id")
    ).distinct()
    chunks = _split_into_chunks(members.join(texts, "id"), chunk_bytes)
    chunk_window = Window.partitionBy("keep_id", "part", "index").orderBy("id")
    differs = F.col("chunk") != F.first("chunk").over(
        chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        chunks.withColumn("differs", differs)
        .filter("differs AND id != keep_id")
        .select("id")
        .distinct()
    )
