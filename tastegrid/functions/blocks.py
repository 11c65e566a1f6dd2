"""Column expressions that assign ids to blocks and ratings to strata.

Users and items are each partitioned into the same number of blocks. A *cell* holds the ratings for
one user block and one item block. A *stratum* is a set of cells that share no block, and hence no
user or item, so its cells can be trained in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegrid.functions.randomness import random_below


def modulo_block(id_: Column | str, n_blocks: int | Column) -> Column:
    """Assign an id to a block by non-negative modulo."""
    return F.pmod(id_, F.lit(n_blocks))


def random_block(
    side: Column | str,
    id_: Column | str,
    iteration: int | Column,
    n_blocks: int,
    seed: int,
) -> Column:
    """Sample a block uniformly and independently for each side, id and iteration."""
    return random_below(n_blocks, "block", seed, side, id_, F.lit(iteration)).cast(
        "int"
    )


def random_blocks(
    side: Column | str, id_: Column | str, iterations: range, n_blocks: int, seed: int
) -> Column:
    """Return an array with one random block assignment per iteration."""
    indices = F.sequence(F.lit(iterations[0]), F.lit(iterations[-1]))
    return F.transform(indices, lambda i: random_block(side, id_, i, n_blocks, seed))


def stratum_of(
    user_block: Column, item_block: Column, n_blocks: int | Column
) -> Column:
    """Return a cell's stratum. Stratum 0 is the diagonal."""
    return F.pmod(item_block - user_block, F.lit(n_blocks))


def nested_stratum_of(user_block: Column, item_block: Column, n_blocks: int) -> Column:
    """Return a cell's stratum, numbered so that adjacent strata pair the same groups of blocks.

    If ``n_blocks`` is a power of two, this is the XOR of the block indices. Any odd factor of
    ``n_blocks`` is handled by cyclic rotation.
    """
    pow2 = n_blocks & -n_blocks
    rotation = F.pmod(
        F.floor(item_block / pow2) - F.floor(user_block / pow2), n_blocks // pow2
    )
    return rotation * pow2 + user_block.bitwiseXOR(item_block) % pow2
