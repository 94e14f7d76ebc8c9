"""Joining all the n-grams of a corpus to hash shards, and the answers back to their documents.

A row for each n-gram would take five times the space of the text. Here a row holds a block instead: what one slice of
documents asks of one shard. A slice asks for each distinct n-gram once, with its count, so an n-gram that is in every
document does not flood its shard. A second shuffle brings each slice's replies together.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.llm.batches import to_list_array, owners, find_run_offsets, slices
from patronage.llm.blocks import pack_blocks, unpack_blocks

BLOCK_BYTES_PER_BATCH = 2**19
_BLOCK_SCHEMA = "shard long, slice long, block binary"
# What a slice must remember until its replies are in travels as a block for this shard, and comes back unread.
_NO_SHARD = -1


class LookupBatch(NamedTuple):
    """Requests with the counts of their n-grams as values, or replies with the answers.

    A ticket tells a slice which of its documents hold the n-gram.
    """

    slices: np.ndarray
    keys: np.ndarray
    tickets: np.ndarray
    values: np.ndarray

    def summed(self) -> Self:
        """One reply for each slice and ticket, with the total of its values and 0 as its key."""
        runs = find_run_offsets(self.slices)
        cells, places = np.unique(
            owners(runs).astype(np.int64) << 32 | self.tickets, return_inverse=True
        )
        totals = np.zeros(len(cells), np.int64)
        np.add.at(totals, places, self.values)
        return LookupBatch(
            self.slices[runs[cells >> 32]],
            np.zeros_like(cells),
            cells & 0xFFFFFFFF,
            totals,
        )


class ShardJoin(Protocol):
    """The four steps of a join, which run inside tasks."""

    def cut(
        self, docs: pa.RecordBatch
    ) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        """For a slice: a header with a row for each document, the sorted keys of its n-grams, and their rows."""

    def route(self, keys: np.ndarray, salt: int) -> np.ndarray:
        """The shard of each key. The salt varies between slices."""

    def answer(
        self, table: Mapping[int, list[pa.Array]], requests: Iterator[LookupBatch]
    ) -> Iterator[LookupBatch]:
        """For a shard: the replies to its requests, given its blocks of each part of the table."""

    def gather(
        self,
        header: pa.RecordBatch,
        rows: np.ndarray,
        keys: np.ndarray,
        values: np.ndarray,
    ) -> pa.RecordBatch:
        """The result for a slice from its replies, which are repeated for each row that they concern."""


def join_shards(
    docs: DataFrame,
    join: ShardJoin,
    tasks: int,
    schema: StructType,
    table: DataFrame | None = None,
) -> DataFrame:
    """Join documents with ``id`` and ``text`` to shards, which are dealt out in turn to so many tasks.

    The table, if there is one, has ``shard``, ``part`` and ``block``.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, part in enumerate(slices(batches, "text")):
            header, keys, rows = join.cut(part)
            bounds = find_run_offsets(keys)
            name = task << 32 | number
            keys, (tickets, holders) = keys[bounds[:-1]], _assign_tickets(
                rows, bounds, len(part)
            )
            shards, blocks = pack_blocks(
                join.route(keys, task + number), keys, tickets, np.diff(bounds)
            )
            yield _build_block_batch(shards, name, blocks)
            yield _build_block_batch(
                _NO_SHARD,
                name,
                _serialize_arrays(header=header.to_struct_array(), holders=holders),
            )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, own in _iter_sorted_groups(
            slices(batches, "block", BLOCK_BYTES_PER_BATCH), "shard"
        ):
            held = defaultdict(list)
            for part, rows in _iter_sorted_groups(own, "part"):
                if part >= 0:
                    held[part] = [batch["block"] for batch in rows]
                elif shard == _NO_SHARD:
                    yield from (
                        _build_block_batch(shard, batch["slice"], batch["block"])
                        for batch in rows
                    )
                else:
                    yield from (
                        _build_block_batch(shard, *pack_blocks(*reply))
                        for reply in join.answer(held, map(_unpack_lookups, rows))
                    )

    def gather(rows: pa.Table) -> pa.Table:
        is_sealed = pc.field("shard") == _NO_SHARD
        header, holders = _deserialize_arrays(rows.filter(is_sealed)["block"][0])
        replies = map(
            _unpack_lookups,
            slices(
                rows.filter(~is_sealed).to_batches(), "block", BLOCK_BYTES_PER_BATCH
            ),
        )
        _, keys, tickets, values = map(
            np.concatenate, zip(np.empty((4, 0), np.int64), *replies)
        )
        concerned = holders.take(tickets)
        times = concerned.value_lengths().to_numpy()
        header = pa.RecordBatch.from_struct_array(header)
        rows = concerned.flatten().to_numpy()
        return pa.table(
            join.gather(header, rows, np.repeat(keys, times), np.repeat(values, times))
        )

    # Sorted rows fall into the same slices when a lost task runs again, so old and new blocks fit together.
    sent = (
        docs.sortWithinPartitions("id", "text")
        .mapInArrow(ask, _BLOCK_SCHEMA)
        .withColumn("part", F.lit(-1))
    )
    if table is not None:
        sent = sent.unionByName(table, allowMissingColumns=True)
    turn = F.when(F.col("shard") == _NO_SHARD, F.hash("slice")).otherwise(
        F.col("shard")
    )
    at_shards = sent.repartitionById(tasks, F.pmod(turn, F.lit(tasks)).cast("int"))
    answered = at_shards.sortWithinPartitions("shard", F.desc("part")).mapInArrow(
        answer, _BLOCK_SCHEMA
    )
    return answered.groupBy("slice").applyInArrow(gather, schema)


def _assign_tickets(
    rows: np.ndarray, bounds: np.ndarray, documents: int
) -> tuple[np.ndarray, pa.ListArray]:
    """A ticket for each stretch of rows, and the rows of each ticket. A single row is its own ticket."""
    is_repeated = np.diff(bounds) > 1
    tickets = np.where(
        is_repeated, documents + np.cumsum(is_repeated) - 1, rows[bounds[:-1]]
    )
    single = to_list_array(
        np.arange(documents, dtype=rows.dtype), np.arange(documents + 1)
    )
    return tickets, pa.concat_arrays(
        [single, to_list_array(rows, bounds).filter(is_repeated)]
    )


def _build_block_batch(
    shard: int | np.ndarray, name: int | np.ndarray, blocks: pa.Array
) -> pa.RecordBatch:
    shards, names = (np.full(len(blocks), column, np.int64) for column in (shard, name))
    return pa.record_batch({"shard": shards, "slice": names, "block": blocks})


def _unpack_lookups(rows: pa.RecordBatch) -> LookupBatch:
    block, *columns = unpack_blocks(rows["block"], values=2)
    return LookupBatch(rows["slice"].to_numpy()[block], *columns)


def _iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Each value of a sorted column with a stream of its rows."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(find_run_offsets(batch[column].to_numpy()))
    )
    return groupby(runs, lambda run: run[column][0].as_py())


def _serialize_arrays(**arrays: pa.Array) -> pa.Array:
    row = pa.record_batch(
        {name: to_list_array(array, [0, len(array)]) for name, array in arrays.items()}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, row.schema, options=options) as writer:
        writer.write_batch(row)
    return pa.array([sink.getvalue().to_pybytes()])


def _deserialize_arrays(block: pa.BinaryScalar) -> list[pa.Array]:
    return [
        column.flatten()
        for column in pa.ipc.open_stream(block.as_py()).read_next_batch().columns
    ]
