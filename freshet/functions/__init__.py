"""Row-level SQL expression builders.

These functions take column names or Spark SQL expressions and return a Spark SQL expression for
use in ``selectExpr``, ``where``, ``expr`` or ``spark.sql``. Spark parses a SQL string in one call,
whereas building the same expression from ``Column`` objects takes several JVM calls per operator.
"""
