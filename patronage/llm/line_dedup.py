"""Removing lines that many documents share, such as menus and licence notices, with built-in functions only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.columns import WHITE_SPACE, ascii_lower, text_or_empty
from patronage.llm.steps import store
from patronage.operators.groups import get_shuffle_partitions
from patronage.sources.scratch import drop_materialized

_WORD_BITS = 64
# What a row of a broadcast table takes beside its words.
_ROW_BYTES = 96
_HASH_COLUMNS = ("high", "low")


def build_keep_bitmaps(
    docs: DataFrame,
    *,
    min_documents: int = 2,
    keep_first: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The id and ``keep_bitmap`` of each document that loses a line. Only hashes are shuffled, never text.

    Texts are split at line feeds, and a null or empty text is one empty line. A line's key is the line without
    ASCII white space at its ends and with A to Z in lower case; keys are compared by a 128-bit hash. A key that
    occurs in at least ``min_documents`` documents loses its lines, except for the very first by id and position
    if ``keep_first`` is set. Blank lines always stay. Repeated rows count once and rows without an id not at all.

    A bitmap is a run-length coded list of 64-bit words, with a set bit for each line that stays. Each entry holds
    a ``word`` and the number of words of all ones ``skipped`` before it. Lines after the last entry stay.
    """
    lines = store(_hash_lines(docs, id_col, text_col))
    # Lanes divide the documents, so a line that is everywhere is spread over as many ranges as there are lanes.
    lane = F.pmod(F.xxhash64("id"), F.lit(get_shuffle_partitions(docs.sparkSession)))
    filled = lines.filter(~F.col("blank")).select(
        *_HASH_COLUMNS, lane.alias("lane"), "id", "position"
    )

    dropped = filled.join(
        _find_frequent_keys(filled, min_documents), [*_HASH_COLUMNS, "lane"]
    )
    if keep_first:
        dropped = dropped.filter(F.struct("id", "position") != F.col("first"))
    bitmaps = store(_encode_bitmaps(dropped).withColumnRenamed("id", id_col))
    drop_materialized(lines)
    return bitmaps


def apply_bitmaps(
    docs: DataFrame,
    bitmaps: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_bytes: int = 32 * 2**20,
) -> DataFrame:
    """For every row its id, the text of the lines that stay, ``n_lines`` before dropping and ``n_dropped``.

    The bitmaps are measured first. Up to ``broadcast_bytes`` they are sent to the texts, which then never move.
    Beyond that, the two meet in a shuffle.
    """
    all_ones = F.lit(-1).cast("long")
    runs = F.transform(
        "keep_bitmap",
        lambda entry: F.array_append(
            F.array_repeat(all_ones, entry.skipped), entry.word
        ),
    )
    words = bitmaps.select(F.col(id_col).alias("id"), F.flatten(runs).alias("words"))
    if (
        words.agg(F.sum(_ROW_BYTES + F.size("words") * 8)).first()[0] or 0
    ) <= broadcast_bytes:
        words = F.broadcast(words)

    def stays(_: Column, position: Column) -> Column:
        word = F.coalesce(F.get("words", (position / _WORD_BITS).cast("int")), all_ones)
        return F.getbit(word, position % _WORD_BITS) == 1

    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    ).join(words, "id", "left")
    split = texts.withColumn("lines", F.split("text", "\n")).withColumn(
        "kept", F.filter("lines", stays)
    )
    return split.select(
        F.col("id").alias(id_col),
        F.concat_ws("\n", "kept").alias(text_col),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
    )


def _hash_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    numbered = F.posexplode(F.split(text_or_empty(text_col), "\n")).alias(
        "position", "line"
    )
    lines = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), numbered
    )
    keyed = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).withColumn(
        "key", ascii_lower(F.col("line"))
    )
    halves = (F.xxhash64(F.lit(half), "key").alias(half) for half in _HASH_COLUMNS)
    return keyed.select("id", "position", *halves, (F.col("key") == "").alias("blank"))


def _find_frequent_keys(lines: DataFrame, min_documents: int) -> DataFrame:
    """The keys in enough documents, once for each lane that holds them, with their ``first`` place of all."""
    in_lane = Window.partitionBy(*_HASH_COLUMNS, "lane").orderBy("id", "position")
    ranged = lines.repartitionByRange(*_HASH_COLUMNS, "lane").sortWithinPartitions(
        *_HASH_COLUMNS, "lane", "id", "position"
    )
    is_first_in_document = ~F.lag("id").over(in_lane).eqNullSafe(F.col("id"))
    firsts = ranged.withColumn("is_first", is_first_in_document).filter("is_first")
    lanes = firsts.groupBy(*_HASH_COLUMNS, "lane").agg(
        F.count("*").alias("documents"),
        F.min(F.struct("id", "position")).alias("first"),
    )
    of_key = Window.partitionBy(*_HASH_COLUMNS)
    totals = lanes.withColumns(
        {
            "documents": F.sum("documents").over(of_key),
            "first": F.min("first").over(of_key),
        }
    )
    return totals.filter(F.col("documents") >= min_documents).drop("documents")


def _encode_bitmaps(dropped: DataFrame) -> DataFrame:
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("position") % _WORD_BITS
    )
    index = (F.col("position") / _WORD_BITS).cast("int").alias("index")
    words = dropped.groupBy("id", index).agg(F.bitwise_not(F.bit_or(bit)).alias("word"))
    listed = words.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("index", "word"))).alias("words")
    )

    def coded(entry: Column, place: Column) -> Column:
        previous = F.coalesce(F.get("words", place - 1)["index"], F.lit(-1))
        return F.struct(
            (entry["index"] - previous - 1).alias("skipped"), entry.word.alias("word")
        )

    return listed.select("id", F.transform("words", coded).alias("keep_bitmap"))
