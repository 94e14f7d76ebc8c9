"""DataFrame transformations shared by several operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.joins import null_safe_join
from patronage.settings import session_settings
from patronage.sources.scratch import materialize, materialize_and_measure

# Keep Arrow batches small: both the executor and its Python worker hold a copy off-heap.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
    "spark.sql.parquet.compression.codec": "zstd",
}
# Number of 64-bit words in the id Bloom filter, which also caps the number of rows broadcast.
_FILTER_WORDS = 2**19


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its upstream shuffle files."""
    with session_settings(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize(rows)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame like :func:`store`, computing the given aggregates in the same pass."""
    with session_settings(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize_and_measure(rows, **aggregates)


def filter_by_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Return the rows that have a match in ``ids`` on ``id_col``."""
    return bloom_filter_by_ids(rows, ids, id_col).join(ids, id_col, "left_semi")


def select_one_row_per_id(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Semi-join ``rows`` to ``ids`` and deduplicate on ``id_col``, shuffling the rows only once."""
    wrapped = rows.select(F.col(id_col).alias("id"), F.struct("*").alias("row"))
    matched = wrapped.repartition("id").join(
        ids.select(F.col(id_col).alias("id")), "id", "left_semi"
    )
    return matched.dropDuplicates(["id"]).select("row.*")


def bloom_filter_by_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Prefilter rows by ``ids``, allowing a few false positives, so a later join avoids shuffling most wide rows.

    The ids are broadcast as a fixed-size Bloom filter. Too many ids saturate the filter, and then every row passes.
    """
    id_hash = F.xxhash64(F.col(id_col).try_cast(rows.schema[id_col].dataType))
    word_index = F.pmod(id_hash, F.lit(_FILTER_WORDS))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.shiftright(id_hash, shift)
        )
        for shift in (32, 40)
    )
    bit_mask = first_bit.bitwiseOR(second_bit)
    bloom = ids.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("set_bits")
    )
    probes = rows.select(
        word_index.alias("word"), bit_mask.alias("bits"), F.struct("*").alias("row")
    )
    return (
        probes.join(F.broadcast(bloom), "word")
        .filter("(set_bits & bits) = bits")
        .select("row.*")
    )


def with_group_partitions(
    rows: DataFrame, group: Sequence[str], row_weight: Column
) -> DataFrame:
    """Add a ``part`` column that hash-partitions each group by ``id``. Each row fills ``row_weight`` of a partition."""
    large_groups = store(
        rows.groupBy(*group)
        .agg(F.ceil(F.sum(row_weight)).alias("parts"))
        .filter("parts > 1")
    )
    partition_id = F.coalesce(F.pmod(F.xxhash64("id"), "parts"), F.lit(0))
    return (
        rows.join(large_groups, list(group), "left")
        .withColumn("part", partition_id)
        .drop("parts")
    )


def with_exclusive_prefix_sum(
    rows: DataFrame,
    name: str,
    amount: Column,
    group: str,
    bucket: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows in each group, scaling to groups of any size.

    ``bucket`` must be non-decreasing in ``order_by`` order. Each window partition holds only the rows of one bucket
    or the bucket totals of one group.
    """
    rows = rows.withColumns({"_stretch": bucket, "_amount": amount})
    totals_window = (
        Window.partitionBy(group)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rows_window = (
        Window.partitionBy(group, "_stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_totals = rows.groupBy(group, "_stretch").agg(
        F.sum("_amount").alias("_total")
    )
    bucket_offsets = bucket_totals.select(
        group,
        "_stretch",
        (F.sum("_total").over(totals_window) - F.col("_total")).alias("_base"),
    )
    local_sums = rows.withColumn(
        name, F.sum("_amount").over(rows_window) - F.col("_amount")
    )
    joined = null_safe_join(local_sums, bucket_offsets, [group, "_stretch"], "inner")
    return joined.withColumn(name, F.col(name) + F.col("_base")).drop(
        "_stretch", "_amount", "_base"
    )


def sample_by_hash(rows: DataFrame, size: Column | int, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by ``id`` hash. ``size`` is the row count of the table or of each row's stratum."""
    expected_rank = F.shiftrightunsigned(F.xxhash64("id"), 11) / 2.0**53 * size
    # Without this prefilter, every task would send a full sample to the single task that applies the global limit.
    return (
        rows.filter(expected_rank < 2 * max_rows + 100)
        .orderBy(expected_rank, "id")
        .limit(max_rows)
    )


def sample_balanced_by_label(
    labels: DataFrame, label_counts: Mapping, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``id`` and ``label``, balanced across labels until the rare ones run out.

    ``label_counts`` maps each label to its row count. Sampling is deterministic and based only on the ids.
    """
    label_sizes = F.create_map(
        *(F.lit(item) for pair in label_counts.items() for item in pair)
    )
    return sample_by_hash(labels, label_sizes[F.col("label")], max_rows)
