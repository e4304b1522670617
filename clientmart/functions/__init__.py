"""Builders for scalar and aggregate SQL expressions.

Each function takes Spark SQL expression strings (usually column names) and returns an expression string for
``selectExpr``, ``where``, ``expr`` or ``spark.sql``. They use built-in functions only, and none depends on the
session time zone or ANSI mode.
"""
