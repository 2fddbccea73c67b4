"""Scalar expression builders. All expressions are evaluated inside the JVM.

The builders take and return Spark SQL strings, for use with ``selectExpr`` or ``F.expr``. Telemetry rows have
well over a hundred columns, and building one ``Column`` tree per signal costs seconds of Py4J calls, whereas
the equivalent SQL string costs milliseconds.
"""
