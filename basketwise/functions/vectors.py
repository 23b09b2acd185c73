"""Vector arithmetic on array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, expr


def dot(left: str, right: str, n_dims: int) -> Column:
    """Return the dot product of two array columns, summed left to right in double precision.

    The expression is unrolled because Spark generates code for plain arithmetic but interprets higher-order functions.
    """
    return expr(
        " + ".join(
            ["0d", *(f"double({left}[{i}]) * {right}[{i}]" for i in range(n_dims))]
        )
    )


def is_nonzero(vector_col: str) -> Column:
    """Check whether a vector has at least one nonzero element."""
    return (array_max(vector_col) > 0) | (array_min(vector_col) < 0)
