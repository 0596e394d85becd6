"""Expressions for splitting CSV text stored in a column.

Spark's CSV reader requires files that share one schema. These expressions handle CSV bodies
stored as table rows, each with its own header. They never fail on malformed quoting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formline.functions.columns import ColumnOrName, as_column

# An optional quoted section (quotes escaped by doubling), then anything up to a comma or line ending.
# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"(?:\A\uFEFF)?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)


def split_csv_records(body: ColumnOrName) -> Column:
    """Split a CSV body into raw records, dropping the byte order mark, line endings and empty lines."""
    return F.array_remove(F.regexp_extract_all(body, F.lit(_RECORD_PATTERN), 1), "")


def split_csv_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into unquoted fields without trimming whitespace."""
    record = as_column(record)

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )
