"""Builders for Spark SQL expression strings.

Each function takes column names or other expressions and returns an expression that uses only built-in
functions, for use in ``where``, ``selectExpr``, ``spark.sql`` or :func:`named`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**exprs: str) -> list[Column]:
    """Convert SQL expressions to columns for ``select`` or ``agg``, each aliased to its keyword."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]
