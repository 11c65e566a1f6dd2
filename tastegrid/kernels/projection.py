"""Matrix products over batches of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tastegrid.kernels.batches import Batches, to_matrix, to_vectors, with_columns


def gram_terms(rank: int, vectors: Batches) -> Batches:
    """Compute the Gram matrix of ``features``, flattened into (``entry``, ``value``) rows."""
    gram = np.zeros((rank, rank))
    for batch in vectors:
        features = to_matrix(batch["features"])
        gram += features.T @ features
    yield pa.record_batch({"entry": np.arange(gram.size), "value": gram.ravel()})


def projected(matrix: np.ndarray, vectors: Batches) -> Batches:
    """Yield each batch with its ``features`` multiplied by ``matrix``."""
    for batch in vectors:
        yield with_columns(
            batch, features=to_vectors(to_matrix(batch["features"]) @ matrix)
        )
