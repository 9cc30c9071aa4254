"""Column expressions and naming helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words, preserving order. Null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the ``words`` in a text."""
    return F.size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often ``body`` uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Generate temporary column names that do not collide with those in ``df``, ignoring case."""
    existing_names, prefix = {name.lower() for name in df.columns}, "_"
    while any(prefix + name in existing_names for name in base_names):
        prefix += "_"
    return [prefix + name for name in base_names]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any with the same names."""
    (temp_name,) = unique_column_names(df, "values")
    df = df.withColumn(temp_name, struct_col)
    field_names = df.schema[temp_name].dataType.names
    return df.withColumns({name: F.col(temp_name)[name] for name in field_names}).drop(
        temp_name
    )
