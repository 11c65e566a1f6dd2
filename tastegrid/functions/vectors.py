"""Column expressions over latent vectors stored as arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")

# Above this rank, an unrolled sum nests too deeply for Spark's analyzer.
MAX_UNROLLED_RANK = 128
# Spark excludes expressions containing a lambda from whole-stage codegen. Starting a long sum from
# this zero lets the generated code be split into methods small enough to JIT-compile.
UNFUSED_ZERO = "aggregate(array(0D), 0D, (total, term) -> total + term)"


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return (value > -INFINITY) & (value < INFINITY)


def is_valid_vector(features: str, rank: int) -> Column:
    """Return true if the vector consists of exactly ``rank`` finite values, otherwise false."""
    non_finite = (
        f"array_contains({features}, float('{x}'))" for x in ("NaN", "inf", "-inf")
    )
    # array_contains returns null, not false, if there is no match and the array contains a null.
    return F.expr(f"size({features}) = {rank} AND ({' OR '.join(non_finite)}) IS FALSE")


def is_zero(features: str) -> Column:
    """Check whether all elements of a vector are zero."""
    return (F.array_min(features) == 0) & (F.array_max(features) == 0)


def to_double_vector(features: str) -> Column:
    """Cast a vector to double precision."""
    return F.col(features).cast("array<double>")


def dot(left: str, right: str, rank: int) -> Column:
    """Return the double-precision dot product of two vector columns, or null if either is null.

    Terms are summed in index order, so results are deterministic. The sum is unrolled up to
    ``MAX_UNROLLED_RANK`` because Spark compiles plain arithmetic but interprets array folds.
    """
    if rank > MAX_UNROLLED_RANK:
        products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
    terms = (
        f"double(get({left}, {i})) * double(get({right}, {i}))" for i in range(rank)
    )
    return F.expr(" + ".join([UNFUSED_ZERO, *terms]))


def squared_norm(features: str | Column) -> Column:
    """Return the squared L2 norm of a vector in double precision."""
    return F.aggregate(features, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def linear_combination(
    left_weight: Column, left: Column | str, right_weight: Column, right: Column | str
) -> Column:
    """Return the vector ``left_weight * left + right_weight * right``."""
    # Bind the weights to a lambda argument so Spark evaluates them once, not once per element.
    weights = F.array(F.struct(left_weight.alias("left"), right_weight.alias("right")))
    return F.transform(
        weights,
        lambda w: F.zip_with(left, right, lambda x, y: w["left"] * x + w["right"] * y),
    )[0]


def vector_sum(features: str, rank: int, weight: str = "1D") -> Column:
    """Compute the weighted sum of a group's vectors, with map-side partial aggregation."""
    sums = ", ".join(f"sum({weight} * get({features}, {i}))" for i in range(rank))
    return F.expr(f"array({sums})")


def vector_mean(features: str, rank: int) -> Column:
    """Compute the mean of a group's vectors, with map-side partial aggregation."""
    means = ", ".join(f"sum(get({features}, {i})) / count(1)" for i in range(rank))
    return F.expr(f"array({means})")
