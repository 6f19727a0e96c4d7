"""Row-level transformations, written as built-in Spark SQL expressions.

The functions take and return SQL strings for use with ``selectExpr``, ``where`` or ``F.expr``.
Strings keep nested lambdas readable and need one JVM call instead of one per operator. None of
the expressions depends on the session time zone or ANSI mode.
"""
