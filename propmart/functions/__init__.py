"""Row-level expression builders that use only Spark's built-in functions.

Each takes and returns Spark SQL strings for ``selectExpr``, ``where`` or ``expr``. Applying an
expression to dozens of columns therefore takes one JVM call instead of hundreds.
"""
