"""Scalar and aggregate expression builders.

They take and return Spark SQL strings, so they can be nested in ``selectExpr``, ``where`` and each other,
and a 40-column projection needs one JVM call instead of hundreds.
"""
