"""Column expressions for cleaning scraped text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formline.functions.columns import ColumnOrName, as_column

ASCII_WHITE_SPACE = " \t\n\v\f\r"

# Missing-value tokens in CSV exports and page cells. Matching is case- and whitespace-sensitive.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_missing(text: ColumnOrName) -> Column:
    """Return null if the text exactly matches a missing-value token, otherwise the text."""
    text = as_column(text)
    return F.when(~text.isin(*MISSING_TOKENS), text)


def clean_text(text: ColumnOrName, remove: str | None = None) -> Column:
    """Cast to string, delete all occurrences of `remove` and trim surrounding whitespace."""
    text = as_column(text).cast("string")
    if remove:
        text = F.replace(text, F.lit(remove))
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))
