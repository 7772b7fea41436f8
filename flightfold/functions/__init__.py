"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings, so it composes in ``selectExpr``,
``where`` and ``spark.sql`` and runs inside the JVM. None depends on the session's time zone
or ANSI mode.
"""
