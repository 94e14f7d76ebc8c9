"""An exact Jaccard self-join on word shingles by vertical partitioning.

The order of all shingle hashes is cut into fragments, which cuts each document's set into segments (Rong and others,
"Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics", 2017). The overlap of two documents is
counted in each fragment separately and summed per pair, so no task needs a whole set. The steps are:

1. Each fragment counts the documents that hold its shingles. A document with too many shingles of its own can have
   no partner. The others keep their shared shingles, and the rarest of them as a prefix: similar sets always have a
   prefix shingle in common. Equal sets are merged.
2. Each set is compared with one anchor, the most typical set that shares its prefix. This settles a large group of
   near copies with one comparison per member.
3. The sets form blocks by anchor and outcome. Blocks that share a prefix shingle are compared in full, unless their
   anchor already connects them. No link that could join two components is skipped.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    lookup_sorted,
    owners,
    find_run_offsets,
)
from patronage.llm.blocks import merge_and_sort, pack_blocks, summed, unpack_blocks
from patronage.llm.columns import text_or_empty
from patronage.llm.components import find_connected_components, compute_star_edges
from patronage.llm.shards import LookupBatch, join_shards
from patronage.llm.steps import store, with_group_partitions
from patronage.llm.words import extend_hash, hash_words
from patronage.operators.groups import get_shuffle_partitions
from patronage.operators.joins import salted_join
from patronage.sources.scratch import drop_materialized

# Shingles are counted in finer fragments than sets are compared in: one for at most this much text.
_TEXT_BYTES_PER_COUNT = 12 * 2**20
_SHINGLES_PER_BLOCK = 2**19
_COLUMNS_PER_BATCH = 4096
_PROFILE_SCHEMA = "size long, digest binary, typicality double, shared long, prefix array<long>, segments array<array<long>>"


def find_jaccard_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    fragments: int = 8,
    block_rows: int = 256,
) -> DataFrame:
    """Every document's id, its ``n_shingles``, and as ``component_id`` the smallest id that links lead to.

    Words are runs of characters other than ASCII white space, with A to Z in lower case. A document's set holds its
    distinct shingles, compared by a 64-bit hash; a text with fewer words than a shingle is one shingle. Two documents
    link if their Jaccard similarity is at least the threshold, with no rounding. A null or blank text has an empty
    set and links with nothing. Of the rows with one id, one with the most shingles counts. Rows without an id are left
    out, and an empty table gives an empty result. ``fragments`` and ``block_rows`` only divide the work.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1."
        )
    bar = _JaccardThreshold(
        *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    ).filter("id IS NOT NULL")
    profiles = store(_build_set_profiles(texts, shingle_words, bar, fragments))

    largest = (
        profiles.groupBy("id")
        .agg(F.max(F.struct("size", "digest")).alias("set"))
        .select("id", "set.*")
    )
    documents = store(largest)
    hopeful = documents.filter("digest IS NOT NULL")
    firsts = hopeful.groupBy("digest").agg(F.min("id").alias("id"))
    sets = store(
        profiles.join(firsts, ["id", "digest"], "left_semi").dropDuplicates(
            ["id", "digest"]
        )
    )
    copies = salted_join(
        hopeful, sets.select("digest", F.col("id").alias("first")), "digest"
    )
    members = _compare_with_anchors(sets, bar, block_rows)
    links = copies.select("id", "first").union(
        members.filter("linked").select("id", "anchor")
    )
    found = find_connected_components(
        links.union(_compare_blocks(sets, members, bar, block_rows)).filter(
            "id != first"
        )
    )

    drop_materialized(profiles, sets, members)
    grouped = documents.join(found, "id", "left").select(
        "id", "size", F.coalesce("component_id", "id")
    )
    return grouped.toDF(id_col, "n_shingles", "component_id")


@dataclass(frozen=True)
class _JaccardThreshold:
    """A similarity as a fraction. The arithmetic is exact, on columns and on arrays alike."""

    numerator: int
    denominator: int

    def is_met(self, overlap, size, other_size):
        return (
            overlap * self.denominator >= (size + other_size - overlap) * self.numerator
        )

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        return -(-size * self.numerator // self.denominator)

    def largest_partner(self, overlap: Column, size: Column) -> Column:
        return (
            F.call_function(
                "div",
                overlap * (self.numerator + self.denominator),
                F.lit(self.numerator),
            )
            - size
        )


def _build_set_profiles(
    texts: DataFrame, shingle_words: int, bar: _JaccardThreshold, fragments: int
) -> DataFrame:
    """Each document's set ``size``. Those that may have a partner also get a digest, a prefix and segments."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = get_shuffle_partitions(texts.sparkSession)
    counting_fragments = tasks * (text_bytes // (tasks * _TEXT_BYTES_PER_COUNT) + 1)
    schema = StructType([texts.schema["id"], *StructType.fromDDL(_PROFILE_SCHEMA)])
    return join_shards(
        texts,
        _DocumentFrequencyJoin(shingle_words, bar, fragments, counting_fragments),
        tasks,
        schema,
    )


def _assign_fragments(shingles: np.ndarray, fragments: int) -> np.ndarray:
    return ((shingles >> 32) + 2**31) * fragments >> 32


@dataclass(frozen=True)
class _DocumentFrequencyJoin:
    """The join of every set to the number of documents that hold each of its shingles."""

    shingle_words: int
    bar: _JaccardThreshold
    fragments: int
    counting_fragments: int

    def cut(
        self, docs: pa.RecordBatch
    ) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        hashes, bounds = hash_words(docs["text"])
        rows = owners(bounds)
        words_left = bounds[1:][rows] - np.arange(len(rows))
        shingles = np.zeros(len(rows), np.uint64)
        for step in range(self.shingle_words):
            shingles = extend_hash(
                shingles, np.roll(hashes, -step) * (words_left > step)
            )
        is_whole = words_left >= np.minimum(np.diff(bounds), self.shingle_words)[rows]
        shingles, rows = merge_and_sort(
            [[shingles[is_whole].view(np.int64), rows[is_whole]]]
        )

        distinct = find_run_offsets(shingles, rows)[:-1]
        header = pa.record_batch(
            {"id": docs["id"], "size": np.bincount(rows[distinct], minlength=len(docs))}
        )
        return header, shingles[distinct], rows[distinct]

    def route(self, keys: np.ndarray, salt: int) -> np.ndarray:
        return _assign_fragments(keys, self.counting_fragments)

    def answer(
        self, table: Mapping, requests: Iterator[LookupBatch]
    ) -> Iterator[LookupBatch]:
        """The frequencies of a fragment's shared shingles. A shingle of one document gets no reply."""
        held = list(requests)
        shingles, counts = summed((asked.keys, asked.values) for asked in held)
        shingles = shingles[counts > 1]
        counts = counts[counts > 1]
        for asked in held:
            frequency = lookup_sorted(shingles, counts, asked.keys)
            yield LookupBatch(
                *(column[frequency > 0] for column in asked._replace(values=frequency))
            )

    def gather(
        self,
        header: pa.RecordBatch,
        rows: np.ndarray,
        keys: np.ndarray,
        values: np.ndarray,
    ) -> pa.RecordBatch:
        size, shared = header["size"].to_numpy(), np.bincount(
            rows, minlength=len(header)
        )
        # A document's own shingles are the rarest of all, so they take up the first places of its prefix.
        prefix_length = np.where(
            size > 0, shared - self.bar.least_overlap(size) + 1, 0
        ).clip(min=0)
        shared = shared * (prefix_length > 0)

        kept = np.flatnonzero(prefix_length[rows])
        kept = kept[np.lexsort((keys[kept], rows[kept]))]
        shingles = keys[kept]
        rows = rows[kept].astype(np.int64)
        frequency = values[kept]
        bounds = lengths_to_offsets(shared)
        rarest_first = shingles[np.lexsort((frequency, rows))]
        prefixes = rarest_first[
            np.arange(len(rows)) - bounds[rows] < prefix_length[rows]
        ]
        segment = rows * self.fragments + _assign_fragments(shingles, self.fragments)
        segments = to_list_array(
            shingles,
            lengths_to_offsets(
                np.bincount(segment, minlength=len(header) * self.fragments)
            ),
        )

        # Only sets without shingles of their own can be equal. The id keeps the digests of all others apart.
        ids = header["id"].to_pylist()
        salts = (
            b"" if whole else repr(name).encode()
            for name, whole in zip(ids, shared == size)
        )
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end]) + salt if start < end else None
            for (start, end), salt in zip(pairwise(bounds), salts)
        ]
        return pa.record_batch(
            {
                "id": header["id"],
                "size": size,
                "digest": pa.array(digests, pa.binary()),
                "typicality": np.bincount(rows, np.log(frequency), len(header))
                / size.clip(min=1),
                "shared": shared,
                "prefix": to_list_array(prefixes, lengths_to_offsets(prefix_length)),
                "segments": to_list_array(
                    segments, np.arange(len(header) + 1) * self.fragments
                ),
            }
        )


def _build_prefix_postings(sets: DataFrame, bar: _JaccardThreshold) -> DataFrame:
    """Each prefix ``shingle`` with the ``reach``: the largest set that can link if this is the rarest one in common."""
    placed = sets.select("*", F.posexplode("prefix").alias("place", "shingle")).drop(
        "prefix", "segments"
    )
    return placed.withColumn(
        "reach", bar.largest_partner(F.col("shared") - F.col("place"), F.col("size"))
    )


def _join_segments(rows: DataFrame, sets: DataFrame, key: str, name: str) -> DataFrame:
    """The rows, once for each ``fragment`` in which the set that their key names has a segment."""
    joined = rows.join(sets.select(F.col("id").alias(key), "segments"), key)
    return joined.select(
        *rows.columns, F.posexplode("segments").alias("fragment", name)
    ).filter(F.size(name) > 0)


def _block_fraction(block_rows: int) -> Column:
    return F.greatest(F.lit(1 / block_rows), F.col("size") / _SHINGLES_PER_BLOCK)


def _compare_with_anchors(
    sets: DataFrame, bar: _JaccardThreshold, block_rows: int
) -> DataFrame:
    """Each set that shares a prefix shingle with another, with its ``anchor`` and whether the two are ``linked``."""
    postings = _build_prefix_postings(sets, bar)
    most_typical = F.max(F.struct("typicality", "id", "size")).alias("pivot")
    pivots = store(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("sets"), most_typical)
        .filter("sets > 1")
    )
    offers = postings.select("id", "size", "shingle").join(pivots, "shingle")
    chosen = offers.groupBy("id", "size").agg(
        F.max(F.struct("sets", "pivot")).pivot.alias("pivot")
    )
    anchored = store(
        chosen.selectExpr(
            "id", "size", "pivot.id AS anchor", "pivot.size AS anchor_size"
        )
    )

    may_link = bar.is_met(
        F.least("size", "anchor_size"), F.col("size"), F.col("anchor_size")
    )
    pairs = with_group_partitions(
        anchored.filter("id != anchor").filter(may_link),
        ["anchor"],
        _block_fraction(block_rows),
    )
    own = _join_segments(pairs.select("id", "anchor", "part"), sets, "id", "own")
    anchors = _join_segments(
        pairs.select("anchor", "part").distinct(), sets, "anchor", "anchors"
    )
    overlap = F.sum(F.size(F.array_intersect("own", "anchors"))).alias("overlap")
    overlaps = (
        own.join(anchors, ["anchor", "part", "fragment"]).groupBy("id").agg(overlap)
    )

    is_similar = bar.is_met(
        F.coalesce("overlap", F.lit(0)), F.col("size"), F.col("anchor_size")
    )
    linked = (F.col("id") == F.col("anchor")) | is_similar
    members = store(
        anchored.join(overlaps, "id", "left").select(
            "id", "size", "anchor", linked.alias("linked")
        )
    )
    drop_materialized(pivots, anchored)
    return members


def _compare_blocks(
    sets: DataFrame, members: DataFrame, bar: _JaccardThreshold, block_rows: int
) -> DataFrame:
    """Links that connect all similar sets which their anchor does not connect."""
    parted = with_group_partitions(
        members, ["anchor", "linked"], _block_fraction(block_rows)
    )
    tiles = store(
        _block_pairs(_build_prefix_postings(sets.join(parted.drop("size"), "id"), bar))
    )
    needed = tiles.select(F.explode(F.array("left", "right")).alias("block")).distinct()
    rows = parted.select(
        "id", "size", F.struct("anchor", "linked", "part").alias("block")
    )
    rows = store(rows.join(needed, "block", "left_semi"))

    def sides(table: DataFrame, *key: str) -> DataFrame:
        left, right = (
            table.withColumnsRenamed({"block": side, "rows": f"{side}_rows"})
            for side in tiles.columns
        )
        return tiles.join(left, "left").join(right, ["right", *key])

    def listed(*fields: str) -> Column:
        return F.sort_array(F.collect_list(F.struct("id", *fields))).alias("rows")

    cut = rows.join(sets.select("id", "segments"), "id").select(
        "*", F.posexplode("segments").alias("fragment", "part")
    )
    segments = (
        cut.groupBy("block", "fragment")
        .agg(listed("part"))
        .withColumn("rows", F.col("rows.part"))
    )
    schema = tiles.withColumn("overlaps", F.lit(None).cast("binary")).schema
    counted = (
        sides(segments, "fragment")
        .repartition("left", "right", "fragment")
        .mapInArrow(_count_overlaps, schema)
    )
    per_tile = counted.groupBy("left", "right").agg(
        F.collect_list("overlaps").alias("overlaps")
    )
    named = per_tile.join(
        sides(rows.groupBy("block").agg(listed("size"))), ["left", "right"]
    )
    return named.mapInArrow(
        partial(_sum_overlaps, bar), members.select("id", "anchor").schema
    )


def _block_pairs(postings: DataFrame) -> DataFrame:
    """The ``left`` and ``right`` blocks of all comparisons that are still open, each pair once."""
    families = postings.groupBy("shingle", "anchor", "linked").agg(
        F.collect_set("part").alias("parts"),
        F.count("*").alias("sets"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    is_open = "(a.anchor, a.linked) < (b.anchor, b.linked)"
    is_open_within = (
        "a.anchor = b.anchor AND NOT a.linked AND NOT b.linked AND a.sets > 1"
    )
    met = (
        families.alias("a")
        .join(families.alias("b"), "shingle")
        .filter("a.size <= b.reach AND b.size <= a.reach")
    )
    met = met.filter(f"{is_open} OR {is_open_within}")
    for side, family in (("left", "a"), ("right", "b")):
        block = F.struct(f"{family}.anchor", f"{family}.linked", "part")
        met = met.withColumn("part", F.explode(f"{family}.parts")).withColumn(
            side, block
        )
    return met.select("left", "right").filter("left <= right").distinct()


def _count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, (left, right) in enumerate(
            zip(batch.column("left_rows"), batch.column("right_rows"))
        ):
            overlaps = _compute_overlap_matrix(left.values, right.values).ravel()
            filled = np.flatnonzero(overlaps)
            rows, packed = pack_blocks(
                np.full(len(filled), row), filled, overlaps[filled]
            )
            yield batch.select(["left", "right"]).take(rows).append_column(
                "overlaps", packed
            )


def _compute_overlap_matrix(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """How many shingles each left segment has in common with each right one."""
    common = np.intersect1d(left.flatten(), right.flatten())
    cells = [
        (
            owners(side.offsets.to_numpy()),
            lookup_sorted(
                common, np.arange(len(common)), side.flatten().to_numpy(), -1
            ),
        )
        for side in (left, right)
    ]
    overlaps = np.zeros((len(left), len(right)), np.int32)
    for first in range(0, len(common), _COLUMNS_PER_BATCH):
        width = min(_COLUMNS_PER_BATCH, len(common) - first)
        holds = [np.zeros((len(side), width), np.float32) for side in (left, right)]
        for matrix, (rows, columns) in zip(holds, cells):
            inside = (columns >= first) & (columns < first + width)
            matrix[rows[inside], columns[inside] - first] = 1
        overlaps += (holds[0] @ holds[1].T).astype(np.int32)
    return overlaps


def _sum_overlaps(
    bar: _JaccardThreshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for partials, left, right in zip(
            *batch.select(["overlaps", "left_rows", "right_rows"]).columns
        ):
            (left_ids, left_sizes), (right_ids, right_sizes) = (
                left.values.flatten(),
                right.values.flatten(),
            )
            overlaps = np.zeros((len(left), len(right)), np.int64)
            np.add.at(overlaps.ravel(), *unpack_blocks(partials.values, values=1)[1:])
            rows, columns = np.nonzero(
                bar.is_met(
                    overlaps, left_sizes.to_numpy()[:, None], right_sizes.to_numpy()
                )
            )
            ids, ends = pa.concat_arrays([left_ids, right_ids]), compute_star_edges(
                rows, columns + len(left)
            )
            yield pa.record_batch(
                [ids.take(end) for end in ends], names=["id", "anchor"]
            )
