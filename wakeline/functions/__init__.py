"""Scalar expressions composed entirely of Spark built-in functions.

Expressions that are repeated for every column of every table are built as SQL strings: one call
passes the whole projection to Spark, whereas the Column API needs a JVM round trip for each node.
None of them depends on the session time zone or ANSI mode.
"""
