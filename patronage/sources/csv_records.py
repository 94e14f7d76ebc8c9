"""Split CSV files into records in parallel, including records with line breaks in quoted fields.

A task that starts mid-file cannot know whether it is inside quotes, so each line is evaluated for both initial quote
states and the results are summarized per split. Scanning a file's summaries in order gives each split's initial state.
"""

from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.literals import create_literal_df
from patronage.sources.scratch import materialize

# Matches any complete fields followed by an unclosed quoted field. A quote is literal unless the field starts with one.
_ENDS_IN_QUOTES = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
_SPLIT_KEY = ("file", "start")


class CsvLines:
    """The lines of a CSV file or folder. Construction scans the input once and collects one summary row per split."""

    def __init__(self, spark: SparkSession, path: str):
        line = F.col("value")
        has_quote = F.col("value").contains('"')
        self.lines = spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("place"),
            line,
            (has_quote & line.rlike(_ENDS_IN_QUOTES)).alias("opens"),
            (~has_quote | F.concat(F.lit('"'), line).rlike(_ENDS_IN_QUOTES)).alias(
                "stays_open"
            ),
        )
        summaries = self.lines.groupBy(*_SPLIT_KEY).agg(
            F.min(F.when(~line.isin("", "\r"), F.struct("place", "value"))).alias(
                "first"
            ),
            F.bool_or(
                F.col("opens") | _strip_carriage_return(line).contains("\r")
            ).alias("has_breaks"),
            F.bool_or(~F.col("stays_open")).alias("can_close"),
            F.max(F.when(_resets_quote_state(), F.struct("place", "opens"))).alias(
                "settled"
            ),
            F.collect_list(F.when(_toggles_quote_state(), F.col("place"))).alias(
                "flips"
            ),
        )
        toggles_since_reset = F.size(
            F.filter(
                "flips",
                lambda position: position > F.coalesce("settled.place", F.lit(-1)),
            )
        )
        self.splits = sorted(
            summaries.withColumn("flips", toggles_since_reset).collect(),
            key=lambda split: split[:2],
        )
        self._first_lines = {
            split.file: split.first for split in reversed(self.splits) if split.first
        }

    @property
    def headers(self) -> dict[str, str]:
        """The header of each file that has one."""
        return {
            file: first_line.value.removesuffix("\r")
            for file, first_line in sorted(self._first_lines.items())
        }

    @property
    def has_quoted_breaks(self) -> bool:
        """Whether any record contains a line feed or carriage return. If none does, each line is one record."""
        return any(split.has_breaks for split in self.splits)

    def records(self) -> DataFrame:
        """Return a materialized DataFrame with each data record's ``text`` and its file's ``header``."""
        schema = "file string, start bigint, starts_open boolean, head bigint, tail bigint, header string, top bigint"
        lines = self.lines.join(
            create_literal_df(
                self.lines.sparkSession, list(self._split_starts()), schema
            ),
            list(_SPLIT_KEY),
        )
        split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("place")
        running_window = split_window.rowsBetween(Window.unboundedPreceding, 0)
        parity_df = lines.withColumn(
            "is_flipped",
            F.count_if(_toggles_quote_state()).over(running_window) % 2 == 1,
        )
        base_state = F.last(
            F.when(_resets_quote_state(), F.col("opens") != F.col("is_flipped")),
            ignorenulls=True,
        ).over(running_window)
        quote_state_df = parity_df.withColumn(
            "ends_open", F.coalesce(base_state, "starts_open") != F.col("is_flipped")
        )

        # Key each record by its split and index, or by a boundary ID if it spans multiple splits.
        ends_record = (~F.col("ends_open")).cast("int")
        record_index = F.sum(ends_record).over(running_window) - ends_record
        record_count = F.sum(ends_record).over(Window.partitionBy(*_SPLIT_KEY))
        boundary_id = F.when(record_index == record_count, F.col("tail")).when(
            (record_index == 0) & F.col("starts_open"), F.col("head")
        )
        record_key = F.when(
            boundary_id.isNull(), F.array("start", record_index)
        ).otherwise(F.array(boundary_id))
        records_df = (
            quote_state_df.withColumn("name", record_key)
            .groupBy("file", "header", "top", "name")
            .agg(
                F.min("place").alias("place"),
                F.array_join(
                    F.sort_array(
                        F.collect_list(F.struct("start", "place", "value"))
                    ).value,
                    "\n",
                ).alias("text"),
            )
        )
        data_df = records_df.filter("place != top").select(
            "header", _strip_carriage_return(F.col("text")).alias("text")
        )
        return materialize(data_df.filter("text != ''"))

    def _split_starts(self) -> Iterator[tuple]:
        """Yield each split with its initial quote state, its start and end boundary IDs, and its file's header line."""
        for file, splits in groupby(self.splits, lambda split: split.file):
            in_quotes = False
            start_boundary = -1
            header_line = self._first_lines.get(file)
            for split in splits if header_line else ():
                end_boundary = (
                    start_boundary if in_quotes and not split.can_close else split.start
                )
                yield file, split.start, in_quotes, start_boundary, end_boundary, header_line.value.removesuffix(
                    "\r"
                ), header_line.place
                in_quotes = (
                    split.settled.opens if split.settled else in_quotes
                ) != bool(split.flips % 2)
                start_boundary = end_boundary


def _resets_quote_state() -> Column:
    """Return whether a line ends in the same quote state regardless of its initial state."""
    return F.col("opens") == F.col("stays_open")


def _toggles_quote_state() -> Column:
    """Return whether a line ends inside quotes if and only if it starts outside them."""
    return F.col("opens") & ~F.col("stays_open")


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
