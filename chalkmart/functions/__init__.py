"""Scalar and aggregate helpers that build Spark SQL expressions.

The helpers take and return SQL strings for use with `selectExpr`, `where` and `aliased_columns`.
Extracts have dozens of string columns, and a SQL string costs one JVM call regardless of nesting.
"""
