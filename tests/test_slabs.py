"""Tests for Arrow memory usage when tasks serialize chunks and assemble work units."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from tastegrid.kernels.units import feed_units, serialize_chunk


def test_serialize_chunk_does_not_leak_memory():
    batch = pa.record_batch({"value": np.arange(1 << 17)})
    initial_bytes = pa.total_allocated_bytes()
    for chunk_index in range(20):
        serialize_chunk(batch, 0, chunk_index)
    assert pa.total_allocated_bytes() - initial_bytes < batch.nbytes


def test_feed_units_releases_input_batches_before_processing_unit(monkeypatch):
    initial_bytes = pa.total_allocated_bytes()
    usage = []
    n = 10_000
    pool = SimpleNamespace(
        release_unused=lambda: usage.append(pa.total_allocated_bytes())
    )
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)

    def make_batch(_):
        return pa.record_batch(
            {"unit": pa.repeat(0, n), "streamed": pa.repeat(False, n)}
        )

    def process_unit(resident, _):
        assert usage and usage[-1] - initial_bytes < 1.5 * resident.nbytes
        yield resident.num_rows

    assert list(feed_units(process_unit, ["unit"], [], map(make_batch, range(20)))) == [
        20 * n
    ]
