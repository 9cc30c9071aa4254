"""Parsing for CSV lines whose schema varies by row, which ``from_csv`` does not support."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMMA_AND_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def split_csv_line(line: str) -> Column:
    """Split a line into raw fields. Lines without quotes, the common case, use a plain split."""
    return F.expr(f"""
        CASE WHEN contains({line}, '"')
            THEN regexp_extract_all(',' || {line}, r'{_COMMA_AND_FIELD}')
            ELSE split({line}, ',')
        END""")


def unquote_sql(field: str) -> str:
    """Return SQL that unquotes a field from ``split_csv_line`` without trimming it."""
    inner_text = f"substr({field}, 2, length({field}) - 2)"
    return (
        f"""if(startswith({field}, '"'), replace({inner_text}, '""', '"'), {field})"""
    )
