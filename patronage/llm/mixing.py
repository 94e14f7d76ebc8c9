"""Mixing sources to target weights on a low-discrepancy schedule, with built-in functions only.

Each source's documents are shuffled, laid end to end, epoch after epoch, and cut into blocks of equally many
words. The slots of the mix go to the sources by van der Corput points, so that every stretch of the mix holds the
sources in nearly their target shares, and a source's n-th slot takes its n-th block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.columns import text_or_empty, word_count
from patronage.llm.steps import store, with_exclusive_prefix_sum
from patronage.operators.groups import get_shuffle_partitions
from patronage.operators.joins import null_safe_join

# A source is ranked in about this many stretches for each shuffle partition. The result does not depend on it.
_RANGES_PER_PARTITION = 4


def compute_document_sizes(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """A stored table of each document's ``id``, ``source`` and ``size`` in words, which is 0 for a null text.

    Null is a source like any other. Repeated rows count once, and rows without an id are left out.
    """
    size = word_count(text_or_empty(text_col)).alias("size")
    sizes = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), size
    )
    return store(sizes.filter("id IS NOT NULL").distinct())


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Each ``source`` with the next ``weight`` of a repeating cycle, by code point and with null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(
        F.array(*(F.lit(float(weight)) for weight in cycle)), place % len(cycle)
    )
    return sizes.select("source").distinct().withColumn("weight", weight)


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
) -> DataFrame:
    """A stored table of each ``source`` with its ``source_size`` and the ``target`` number of words to take.

    The sources share ``total_share`` times all words by weight. No target exceeds ``max_epochs`` times its source's
    size; the excess goes to the others by weight, for as long as one has room. A source without a positive weight
    gets nothing. The windows here see one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.groupBy("source").agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    sources = null_safe_join(totals, given, ["source"], "left")
    weight = F.when(F.col("weight") > 0, F.col("weight"))
    limit = F.when(
        F.col("weight") > 0, F.col("source_size") * float(max_epochs)
    ).otherwise(0.0)

    # If just the sources that fill up before this one are full, the others get so many words per unit of weight.
    # The true level is the highest of these.
    everything = Window.partitionBy()
    filling = Window.orderBy(limit / weight, "source")
    full = F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, 0)) - limit
    sharing = F.sum(weight).over(
        Window.orderBy((limit / weight).desc(), F.desc("source"))
    )
    level = (
        F.sum("source_size").over(everything) * float(total_share) - full
    ) / sharing
    levelled = sources.withColumn("level", level).withColumn(
        "level", F.max("level").over(everything)
    )
    return store(
        levelled.select(
            "source",
            "source_size",
            F.least(limit, F.col("level") * weight).alias("target"),
        )
    )


def mix(
    sizes: DataFrame, targets: DataFrame, *, block_words: int = 2048, seed: int = 0
) -> DataFrame:
    """The mix as spans of documents: ``slot``, ``offset`` in it, ``source``, ``id``, ``epoch``, ``start``, ``words``.

    Read it in the order of slot and offset; slot numbers have gaps. Every source gives its target rounded down to
    whole words, so its last block and the last document in that block may be cut short. Documents without words
    take no part, and an empty table gives an empty mix. The result depends only on the rows and the seed.
    """
    quotas = targets.select(
        "source", "source_size", F.floor("target").alias("quota")
    ).filter("quota > 0")
    stretch_bits = (
        _RANGES_PER_PARTITION * get_shuffle_partitions(sizes.sparkSession)
    ).bit_length()
    spans = _compute_block_spans(sizes, quotas, block_words, seed, stretch_bits)
    scheduled = null_safe_join(
        spans,
        _schedule_slots(quotas, block_words, stretch_bits),
        ["source", "block"],
        "inner",
    )
    return scheduled.select("slot", "offset", "source", "id", "epoch", "start", "words")


def get_mixed_documents(
    docs: DataFrame, spans: DataFrame, *, id_col: str = "doc_id"
) -> DataFrame:
    """The rows of the documents in the order of a mix, whole and once for each epoch that takes words of them."""
    copies = spans.groupBy("id", "epoch").agg(
        F.min(F.struct("slot", "offset")).alias("place")
    )
    rows = (
        docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row"))
        .repartition("id")
        .dropDuplicates(["id"])
    )
    return rows.join(store(copies), "id").orderBy("place").select("row.*")


def _schedule_slots(
    quotas: DataFrame, block_words: int, stretch_bits: int
) -> DataFrame:
    """Each ``slot`` with its ``source`` and its rank among that source's slots, which is the ``block`` it takes.

    The first 2**k van der Corput points hit every multiple of 2**-k once. Giving a source one multiple for each of
    its blocks therefore gives it exactly as many slots.
    """
    blocks = F.ceil(F.col("quota") / block_words)
    end = F.sum(blocks).over(Window.orderBy(F.asc_nulls_last("source")))
    intervals = quotas.select("source", (end - blocks).alias("begin"), end.alias("end"))
    bits = (quotas.agg(F.sum(blocks)).first()[0] or 1).bit_length()

    def coarse(value: Column) -> Column:
        return F.shiftright(value, max(0, bits - stretch_bits))

    mirrored = F.conv(F.reverse(F.lpad(F.bin("slot"), bits, "0")), 2, 10).cast("long")
    points = (
        quotas.sparkSession.range(2**bits).toDF("slot").withColumn("point", mirrored)
    )
    cells = intervals.withColumn(
        "cell", F.explode(F.sequence(coarse(F.col("begin")), coarse(F.col("end") - 1)))
    )
    placed = points.withColumn("cell", coarse(F.col("point"))).join(
        store(cells), "cell"
    )
    slots = placed.filter("begin <= point AND point < end").select("slot", "source")
    return with_exclusive_prefix_sum(
        slots, "block", F.lit(1), "source", coarse(F.col("slot")), ["slot"]
    )


def _compute_block_spans(
    sizes: DataFrame, quotas: DataFrame, block_words: int, seed: int, stretch_bits: int
) -> DataFrame:
    """The part of each document that falls in each ``block`` of its source."""
    epoch = F.explode(
        F.sequence(F.lit(0), F.expr("(quota - 1) div source_size").cast("int"))
    )
    copies = null_safe_join(
        sizes.filter("size > 0"), quotas, ["source"], "inner"
    ).withColumn("epoch", epoch)
    shuffled = copies.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epoch", "id"), 1)
    )
    stretch = F.shiftleft(F.col("epoch").cast("long"), stretch_bits) + F.shiftright(
        "draw", 63 - stretch_bits
    )
    laid_out = with_exclusive_prefix_sum(
        shuffled, "begin", F.col("size"), "source", stretch, ["draw", "id"]
    )
    taken = laid_out.filter("begin < quota").withColumn(
        "end", F.least(F.col("begin") + F.col("size"), "quota")
    )

    block = F.explode(
        F.sequence(
            F.expr(f"begin div {block_words:d}"),
            F.expr(f"(end - 1) div {block_words:d}"),
        )
    )
    block_begin = F.col("block") * block_words
    first = F.greatest("begin", block_begin)
    return taken.withColumn("block", block).withColumns(
        {
            "offset": first - block_begin,
            "start": first - F.col("begin"),
            "words": F.least("end", block_begin + block_words) - first,
        }
    )
