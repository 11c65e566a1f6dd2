"""Executor-side handling of work units and *chunks*: rows of one unit serialized into one value.

Spark shuffles a chunk (the ``slab`` column) as opaque bytes, whereas it converts and sorts ordinary
rows individually. Chunking pays off for rows that are shuffled many times and that Spark does not
need to inspect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import pyarrow as pa

from tastegrid.kernels.batches import Batches, groups, rebatch

UnitKernel = Callable[[pa.RecordBatch, Batches], Batches]

SLAB_SCHEMA = "unit bigint, slab_no bigint, slab binary"
CHUNK_BYTES = 1 << 20
RATINGS_PER_ID_BATCH = 1_000_000


class ChunkKey(NamedTuple):
    """Partition and sort key of a chunk stored as a key-value pair."""

    unit: int
    streamed: bool
    slab_no: int


KeyedChunks = Iterator[tuple[ChunkKey, bytes]]


def serialize_chunk(
    batch: pa.RecordBatch,
    unit: int,
    chunk_no: int,
    codec: str | None = None,
    **labels: int,
) -> pa.RecordBatch:
    """Serialize a batch into one :data:`SLAB_SCHEMA` row, with ``labels`` as extra columns.

    The chunk is compressed if ``codec`` is given.
    """
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=codec)
    options.use_threads = False
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    # Pass the chunk as bytes because PyArrow never releases a memoryview it has converted.
    row = {
        "unit": unit,
        "slab_no": chunk_no,
        "slab": sink.getvalue().to_pybytes(),
        **labels,
    }
    return pa.RecordBatch.from_pylist([row])


def pack_chunks(batches: Batches) -> Batches:
    """Pack rows sorted by ``unit`` into chunks, recording their order in ``slab_no``."""
    for (unit,), unit_batches in groups(batches, "unit"):
        first = next(unit_batches)
        rows_per_chunk = max(1, CHUNK_BYTES * first.num_rows // first.nbytes)
        for chunk_no, batch in enumerate(
            rebatch(chain([first], unit_batches), rows_per_chunk)
        ):
            yield serialize_chunk(batch, int(unit), chunk_no)


def sorted_into_slabs(batches: Batches) -> Batches:
    """Pack unsorted rows into chunks, sorting each batch by ``unit`` first."""
    return pack_chunks(batch.sort_by("unit") for batch in rebatch(batches))


def unpacked(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Deserialize chunks into record batches. Batches without a ``slab`` column pass through."""
    for batch in batches:
        if "slab" in batch.schema.names:
            for chunk in batch["slab"]:
                yield from pa.ipc.open_stream(chunk.as_buffer())
        else:
            yield batch


def extract_referenced_ids(sides: Sequence[str], chunks: Batches) -> Batches:
    """Yield each ``unit``, ``side`` and ``id`` in chunks of ratings, deduplicated per batch."""
    for (unit,), unit_batches in groups(unpacked(chunks), "unit"):
        for ratings in rebatch(unit_batches, RATINGS_PER_ID_BATCH):
            for side in sides:
                ids = ratings[f"{side}_id"].unique()
                labels = {
                    "unit": pa.repeat(unit, len(ids)),
                    "side": pa.repeat(side, len(ids)),
                }
                yield pa.record_batch({**labels, "id": ids})


def feed_units(
    work: UnitKernel,
    resident_names: list[str],
    streamed_names: list[str],
    batches: Batches,
) -> Batches:
    """Call ``work`` for each unit with its resident rows and an iterator over its streamed rows."""
    for _, unit_batches in groups(batches, "unit"):
        buffered, streamed = [], []
        for batch in unit_batches:
            n_resident = batch["streamed"].false_count
            buffered.append(batch.select(resident_names).slice(0, n_resident))
            if n_resident < batch.num_rows:
                streamed = chain([batch.slice(n_resident)], unit_batches)
                break
        if buffered[0].num_rows:
            resident = pa.concat_batches(list(unpacked(buffered)))
            buffered = None
            # Arrow's pool would otherwise retain the freed buffers, which NumPy cannot reuse.
            pa.default_memory_pool().release_unused()
            yield from work(
                resident, unpacked(batch.select(streamed_names) for batch in streamed)
            )
            del resident
            pa.default_memory_pool().release_unused()


def to_keyed_chunk(streamed: bool, row: Sequence) -> tuple[ChunkKey, bytes]:
    """Convert a :data:`SLAB_SCHEMA` row to a key-value pair."""
    unit, chunk_no, chunk = row
    return ChunkKey(unit, streamed, chunk_no), chunk


def get_chunk_partition(key: ChunkKey) -> int:
    """Return the partition index of a chunk."""
    return key.unit


def emit_outgoing_chunks(unit: int, chunks: KeyedChunks) -> KeyedChunks:
    """Return the chunks that ``unit`` produced for other units."""
    return ((key, chunk) for key, chunk in chunks if key.unit != unit)


def process_unit(work: UnitKernel, unit: int, chunks: KeyedChunks) -> KeyedChunks:
    """Run ``work`` on one unit's chunks and yield the chunks it produces.

    Resident chunks must precede streamed chunks in the input.
    """
    buffered, streamed = [], []
    for key, chunk in chunks:
        if key.streamed:
            streamed = chain([(key, chunk)], chunks)
            break
        if key.unit == unit:
            buffered.extend(pa.ipc.open_stream(chunk))
    if buffered:
        resident = pa.concat_batches(buffered)
        buffered = None
        for out in work(
            resident, (b for _, chunk in streamed for b in pa.ipc.open_stream(chunk))
        ):
            yield from (
                to_keyed_chunk(False, row) for row in zip(*out.to_pydict().values())
            )
        del resident
        pa.default_memory_pool().release_unused()
