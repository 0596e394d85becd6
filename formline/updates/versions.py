"""SCD Type 2 history of re-scraped entries: when results appeared, changed or were withdrawn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.columns import elements
from formline.operators.frames import union_tables
from formline.operators.keyed import lookup
from formline.operators.membership import rows_among
from formline.operators.ranking import with_row_number
from formline.operators.sequences import scan_in_order
from formline.schemas import ENTRY_KEY, MATCH_COLUMNS
from formline.sources.tables import write_dataset
from formline.sources.workspace import materialize
from formline.updates.entries import SCRAPE_ORDER, starting_entries

_VALUE_COLUMNS = tuple(name for name in MATCH_COLUMNS if name not in ENTRY_KEY)
_VERSION_ORDER = ("is_update", *SCRAPE_ORDER)


def build_match_versions(matches: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per version of each updated entry, with all match columns.

    A scrape creates a new version if it differs from the previous scrape. Each version is valid
    from its own scrape time until the next version's; the initial stored row has a null `valid_from`.
    """
    values = F.array(*_VALUE_COLUMNS).alias("values")
    initial_entries = starting_entries(
        materialize(rows_among(matches, updates, ENTRY_KEY))
    )
    scrapes = union_tables(
        [
            initial_entries.select(*ENTRY_KEY, values),
            updates.select(*ENTRY_KEY, values, *SCRAPE_ORDER).distinct(),
        ]
    ).withColumn("is_update", F.isnotnull("update_id"))

    with_previous = scan_in_order(
        scrapes,
        ENTRY_KEY,
        _VERSION_ORDER,
        recent=lambda window: {"previous": F.lag("values").over(window)},
        reach=1,
    )
    current = F.col("values")
    previous = F.col("previous")
    changed_columns = F.filter(
        F.lit(list(_VALUE_COLUMNS)),
        lambda _, i: previous.isNotNull() & ~current[i].eqNullSafe(previous[i]),
    )
    changes = with_previous.filter(~current.eqNullSafe(previous)).withColumn(
        "changed_columns", changed_columns
    )
    versions = with_row_number(
        changes.drop("previous"), ENTRY_KEY, _VERSION_ORDER, "version"
    )

    end_times = versions.select(
        *ENTRY_KEY,
        (F.col("version") - 1).alias("version"),
        F.col("scraped_at").alias("valid_to"),
    )
    return lookup(
        versions, end_times, [*ENTRY_KEY, "version"], nulls_equal=True
    ).select(
        *ENTRY_KEY,
        F.col("version").cast("int"),
        "update_id",
        F.col("scraped_at").alias("valid_from"),
        "valid_to",
        "changed_columns",
        *elements("values", _VALUE_COLUMNS),
    )


def write_match_versions(
    matches: DataFrame, updates: DataFrame, folder: str
) -> DataFrame:
    """Write the output of `build_match_versions` to `<folder>/versions` and read it back."""
    return write_dataset(build_match_versions(matches, updates), folder, "versions")
