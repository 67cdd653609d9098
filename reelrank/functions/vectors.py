"""Column expressions over factor vectors stored as ``array<float>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of every item and user vector the catalog serves.
RANK = 10


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two numeric arrays, summed in double from the first
    element on.  Null when either side is null."""
    prods = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def vector_problem(features: str | Column, rank: int = RANK) -> Column:
    """Why a vector cannot be served, or null when it can.

    Checks in order: exactly ``rank`` values, then no NaN or infinite value.
    """
    f = _col(features)
    n = F.size(f)
    non_finite = F.exists(
        f, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    return (
        F.when(f.isNull() | (n != rank), F.lit("wrong_length"))
        .when(non_finite, F.lit("non_finite"))
    )


def is_usable_vector(features: str | Column, rank: int = RANK) -> Column:
    """True when the vector has ``rank`` finite values."""
    return vector_problem(features, rank).isNull()


def mean_vector(features: str | Column, rank: int = RANK) -> list[Column]:
    """Aggregate expressions giving the element-wise mean, in double, of a
    group's vectors, one column per dimension (partial aggregation friendly)."""
    f = _col(features)
    return [F.avg(f[i].cast("double")).alias(f"_d{i}") for i in range(rank)]


def sum_vector(features: str | Column, times: str | Column, rank: int = RANK) -> list[Column]:
    """Aggregate expressions giving the element-wise sum, in double, of a
    group's vectors, each taken ``times`` times."""
    f = _col(features)
    return [F.sum(f[i].cast("double") * _col(times)).alias(f"_d{i}") for i in range(rank)]


def pack_vector(rank: int = RANK, prefix: str = "_d") -> Column:
    """Array built from the per-dimension columns made by :func:`mean_vector`
    or :func:`sum_vector`."""
    return F.array(*[F.col(f"{prefix}{i}") for i in range(rank)])
