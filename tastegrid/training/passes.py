"""Core dataflows for SGD training: packing ratings into chunks and running training passes.

Two execution strategies give the same result. One carries whole blocks between passes, which avoids
a join; the other moves only the vectors being updated, which scales to any model size. Whole blocks
are shuffled on every pass for small models or short runs, and otherwise stay cached in their units.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastegrid.kernels import sgd
from tastegrid.kernels.chunks import pack_visits, visited_copies
from tastegrid.kernels.moves import Move, stay
from tastegrid.kernels.sgd import DivergenceError, Steps
from tastegrid.kernels.units import SLAB_SCHEMA, sorted_into_slabs, unpacked
from tastegrid.plans.resident import ResidentSlabs
from tastegrid.plans.scratch import Scratch
from tastegrid.plans.session import session_defaults
from tastegrid.plans.units import cogroup_by_unit
from tastegrid.sources import files
from tastegrid.sources.tables import VECTOR_PARQUET_OPTIONS

CHUNK_SCHEMA = f"{SLAB_SCHEMA}, stratum bigint, n_visits bigint"
ROUTE_SCHEMA = (
    "due bigint, unit bigint, variant int, is_item boolean, id bigint, copy int"
)
VISITED_SCHEMA = "stratum bigint, is_item boolean, id bigint, copy int"
VECTOR_KEY = ["variant", "is_item", "id", "copy"]

# Units share a task until it would process more than this many ratings and vectors.
ROWS_PER_TASK = 1_000_000
# Maximum passes recomputed after an executor is lost, for chained and in-place runs respectively.
MAX_PASSES_PER_CHECKPOINT = 10
MIN_IN_PLACE_PASSES = 20
# Chained passes run as a single job, which is faster for models up to this size.
SMALL_MODEL_BYTES = 24 << 20
# Shuffle files from chained passes are retained until the next checkpoint, so checkpoint earlier
# if they would exceed this size.
MAX_CHAIN_SHUFFLE_BYTES = 3 << 30
# Bytes shuffled in each pass per vector (excluding its values) and per packed rating.
VECTOR_OVERHEAD_BYTES = 64
BYTES_PER_VISIT = 12
FINISHED = -1
# Passes use a fixed partitioning, so adaptive replanning after each one only adds overhead.
DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}


class Pass(NamedTuple):
    """A stratum's :func:`pack_rating_chunks` output, step schedule and post-pass vector routing."""

    chunks: DataFrame
    steps: Steps
    move: Move


def pack_rating_chunks(
    ratings: DataFrame, strata: Sequence[int], n_units: int, n_tasks: int
) -> DataFrame:
    """Sort ratings by ``turn`` within each ``stratum`` and ``unit``, and pack them into chunks.

    This is the only row-level shuffle of ratings in training; passes shuffle whole chunks. Each
    task gets consecutive cells, so a table partitioned by stratum has few files. A chunk's
    ``slab_no`` is the sequence number of its first rating.
    """
    n_cells = len(strata) * n_units
    n_tasks = min(n_tasks, n_cells)
    strata_sql = ", ".join(map(str, strata))
    cell_index = (
        f"(array_position(array({strata_sql}), stratum) - 1) * {n_units} + unit"
    )
    fold_cols = ["smallint(fold)"] if "fold" in ratings.columns else []
    key_cols = "user_id", "user_copy", "item_id", "item_copy"
    return (
        ratings.selectExpr(
            "turn", "int(stratum)", "int(unit)", *key_cols, "score", *fold_cols
        )
        .filter(f"stratum IN ({strata_sql})")
        .repartitionById(
            n_tasks, F.expr(f"int(({cell_index}) * {n_tasks} DIV {n_cells})")
        )
        .sortWithinPartitions("turn")
        .drop("turn")
        .mapInArrow(pack_visits, CHUNK_SCHEMA)
        .withColumn("variant", F.lit(0))
    )


def count_visits_per_stratum(chunks: DataFrame) -> Counter[int]:
    """Return the number of packed ratings in each stratum."""
    return Counter(dict(chunks.groupBy("stratum").sum("n_visits").collect()))


def compute_strata_bitmasks(chunks: DataFrame) -> DataFrame:
    """Return ``visited_in``, a bitmask of strata (modulo 64), for each ``is_item`` and ``id``."""
    return (
        chunks.select("stratum", "slab")
        .mapInArrow(visited_copies, VISITED_SCHEMA)
        .groupBy("is_item", "id")
        .agg(F.expr("bit_or(shiftleft(1L, int(stratum % 64))) AS visited_in"))
    )


def compute_checkpoint_interval(
    n_vectors: int, value_bytes: int, n_ratings: int
) -> int:
    """Return the number of passes between checkpoints, based on the shuffle size per pass."""
    shuffle_bytes = (
        n_vectors * VECTOR_OVERHEAD_BYTES + value_bytes + n_ratings * BYTES_PER_VISIT
    )
    return max(
        1,
        min(
            MAX_PASSES_PER_CHECKPOINT, MAX_CHAIN_SHUFFLE_BYTES // max(shuffle_bytes, 1)
        ),
    )


def should_run_in_place(value_bytes: int, n_passes: int) -> bool:
    """Return whether a run is large and long enough to benefit from caching its vectors."""
    return value_bytes > SMALL_MODEL_BYTES and n_passes > MAX_PASSES_PER_CHECKPOINT


def run_on_whole_blocks(
    scratch: Scratch,
    vectors: DataFrame,
    passes: Sequence[Pass],
    n_tasks: int,
    checkpoint_interval: int = MAX_PASSES_PER_CHECKPOINT,
    source: DataFrame | None = None,
) -> DataFrame:
    """Train sequentially within each ``unit`` and in parallel across units; return a scratch table.

    ``vectors`` has :data:`VECTOR_KEY`, ``unit`` for the first pass, ``n_updates``, ``features``,
    ``pace`` (a step size multiplier) and ``shrink`` (the fraction of the penalty applied per
    update). Any other columns pass through. Between passes, vectors are shuffled as packed slabs.

    Vectors are checkpointed every ``checkpoint_interval`` passes. ``source``, the scratch table
    they are read from, is released after the first checkpoint.
    """
    row_schema, checkpoint = vectors.schema, source
    for pass_group in batched(passes, checkpoint_interval):
        for train_pass in pass_group:
            vectors = _run_pass(
                vectors,
                train_pass,
                n_tasks,
                row_schema if train_pass is passes[-1] else None,
            )
        with session_defaults(vectors.sparkSession, DISABLE_AQE_CONF):
            vectors = scratch.table(vectors)
        scratch.release(checkpoint)
        checkpoint = vectors
    return vectors


def run_in_place(
    scratch: Scratch,
    vectors: DataFrame,
    passes: Sequence[Pass],
    n_units: int,
    source: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`run_on_whole_blocks`, but shuffle a vector only when its unit changes.

    Intended for large models. A pass's shuffle files are removed before the next pass starts.
    Passes with the same ``chunks`` object reuse its shuffle output until the next checkpoint.
    """
    row_schema = vectors.schema.toNullable()
    checkpoint = source
    slabs = vectors.mapInArrow(sorted_into_slabs, SLAB_SCHEMA)
    rating_slabs = {
        train_pass.chunks: train_pass.chunks.select("unit", "slab_no", "slab")
        for train_pass in passes
    }
    for pass_group in batched(passes, MIN_IN_PLACE_PASSES):
        last_use = {train_pass.chunks: train_pass for train_pass in pass_group}
        with ResidentSlabs(slabs, n_units) as cache:
            for train_pass in pass_group:
                train_fn = partial(
                    sgd.train_cell, train_pass.steps, train_pass.move, True
                )
                cache.apply(
                    rating_slabs[train_pass.chunks],
                    train_fn,
                    last_use[train_pass.chunks] is not train_pass,
                )
            slabs = cache.slabs
            if pass_group[-1] is passes[-1]:
                slabs = slabs.mapInArrow(unpacked, row_schema)
            slabs = scratch.table(slabs)
        scratch.release(checkpoint)
        checkpoint = slabs
    return checkpoint


def run_in_slices(
    scratch: Scratch,
    vectors: DataFrame,
    passes: Sequence[Pass],
    n_tasks: int,
    capacity: int,
) -> DataFrame:
    """Like :func:`run_on_whole_blocks`, but for units with more than ``capacity`` vectors.

    Cells are processed in slices of consecutive ratings, and each vector is stored in the partition
    of the next slice that needs it. A slice thus reads and writes only the vectors it updates, so
    the cost is linear in the number of updates regardless of model size or block count. The
    vectors' ``unit`` column and each pass's ``move`` are ignored.
    """
    spark = vectors.sparkSession
    folder = scratch.folder()
    vector_rows = vectors.drop("unit")
    slice_no = F.expr(f"(slab_no - 1) DIV {max(1, capacity // 2)}")
    sliced = [
        train_pass.chunks.withColumn("due", slice_no + (i << 32))
        for i, train_pass in enumerate(passes)
    ]
    chunks = reduce(DataFrame.union, sliced).select("due", "unit", "variant", "slab")
    vector_window = Window.partitionBy(*VECTOR_KEY).orderBy("due")
    routes = scratch.table(
        chunks.mapInArrow(visited_copies, ROUTE_SCHEMA)
        .repartition(*VECTOR_KEY)
        .distinct()
        .withColumn("first", F.row_number().over(vector_window) == 1)
        .withColumn("next_due", F.lead("due").over(vector_window)),
        "due",
    )

    def write_to_next_slice(routed: DataFrame) -> None:
        output_df = routed.select(
            *vector_rows.columns, F.coalesce("next_due", F.lit(FINISHED)).alias("due")
        )
        output_df.write.options(**VECTOR_PARQUET_OPTIONS).parquet(
            folder, "append", "due"
        )

    def read_slice_vectors(slice_id: int) -> DataFrame:
        files.make_dirs(spark, f"{folder}/due={slice_id}")
        return spark.read.schema(vector_rows.schema).parquet(f"{folder}/due={slice_id}")

    initial_routes = routes.filter("first").select(
        *VECTOR_KEY, F.col("due").alias("next_due")
    )
    write_to_next_slice(vector_rows.join(initial_routes, VECTOR_KEY, "left"))
    for (slice_id,) in sorted(chunks.select("due").distinct().collect()):
        in_slice = F.col("due") == slice_id
        slice_vectors = read_slice_vectors(slice_id).join(
            routes.filter(in_slice), VECTOR_KEY
        )
        slice_pass = Pass(
            sliced[slice_id >> 32].filter(in_slice), passes[slice_id >> 32].steps, stay
        )
        write_to_next_slice(
            _run_pass(slice_vectors, slice_pass, n_tasks, slice_vectors.schema)
        )
        files.delete(spark, f"{folder}/due={slice_id}")
    trained = scratch.table(read_slice_vectors(FINISHED))
    files.delete(spark, folder)
    scratch.release(routes)
    return trained


def _run_pass(
    vectors: DataFrame, train_pass: Pass, n_tasks: int, row_schema: StructType | None
) -> DataFrame:
    """Run one pass on rows or slabs. Return rows with ``row_schema``, or slabs if it is None."""
    return cogroup_by_unit(
        vectors,
        train_pass.chunks.selectExpr("unit", "slab_no", "slab"),
        partial(sgd.train_cell, train_pass.steps, train_pass.move, row_schema is None),
        SLAB_SCHEMA if row_schema is None else row_schema.toNullable(),
        n_tasks,
        order=["slab_no"],
    )


@contextmanager
def reporting_divergence() -> Iterator[None]:
    """Re-raise a Spark job failure caused by divergence as a :class:`DivergenceError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if DivergenceError.__name__ in str(error):
            raise DivergenceError(
                "a vector is no longer finite; use smaller steps"
            ) from error
        raise
