"""Column expressions shared across operators, using only Spark's built-in functions.

Longer expressions take column names and are built as a single SQL string. Every ``Column`` operator
is a JVM call, and hundreds of those would take longer than running a small query.
"""


def double(value: float) -> str:
    """Return SQL for a double. A bare ``0.01`` would be a decimal, whose arithmetic differs."""
    return f"double('{float(value)!r}')"
