"""Mix data sources using weights that change over the course of training.

A source's schedule lists its weight at evenly spaced points from the start of training to its
end, with linear interpolation in between. The schedule's integral gives the source's share of all
words and its cumulative word demand at each point. The source's documents are concatenated in
shuffled order, once per epoch, and each is scheduled where demand reaches its midpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.llm.joins import row_key, salted_join, with_documents
from formline.operators.keyed import with_uniqueness_check, lookup
from formline.operators.ranking import with_row_number
from formline.operators.sequences import scan_in_order
from formline.sources.workspace import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TRAINING_ORDER = ("position", "source", "epoch", "offset")


@dataclass(frozen=True)
class Curriculum:
    """A sampling and ordering plan for a training data mix.

    Attributes:
        rows: One row per input row, with its `row_number` in the plan, `doc_id`, `source` and
            `size` in words, plus its source's `source_size` and `target`.
        sequence: One row per sampled occurrence, with `row_number`, `doc_id`, `size`, `epoch`,
            `progress` from 0 to 1 and `position` (word offset in the mix); range-sorted by position.
    """

    rows: DataFrame
    sequence: DataFrame


def build_ramped_schedules(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Build linear schedules that start equal for all sources and average to `weights`.

    Weights are assigned round-robin to the sources in code point order, with nulls last.
    """
    ranked = with_row_number(sources.select("source").distinct(), [], ["source"])
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    mean = F.lit(list(map(float, weights)))[weight_index]
    start = F.lit(float(min(weights)))
    return ranked.select("source", F.array(start, 2 * mean - start).alias("weights"))


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Curriculum:
    """Plan how many times each document is sampled and where it falls in the training order.

    Documents are never split, so a source misses its target by at most half a document. Documents
    with no words, or whose source has no schedule, are excluded. Null is treated as a regular
    source. Duplicate rows and rows with a null id are sampled like any others. The plan depends
    only on the rows and the seed, with ties in position broken by source.

    Args:
        docs: Rows with `doc_id`, `text` and `source`.
        schedules: Non-negative `weights` per `source`. All arrays must have the same length,
            at least two.
        volume: Total word count of the mix, as a multiple of the word count of `docs`.
        max_epochs: Maximum number of times a document is sampled. A capped source's shortfall
            is redistributed among the other sources by weight.
        seed: Seed for the shuffle within each source.
    """
    sized = docs.select(
        "doc_id",
        "source",
        _curriculum_row_key(),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("size"),
    ).withColumn("draw", F.xxhash64("key", F.lit(seed)))
    totals = {"start": F.sum("size"), "row_number": F.count("*")}
    shuffled = materialize(
        scan_in_order(sized, [], ["source", "draw", "doc_id"], totals=totals)
    )
    sources = shuffled.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("start").alias("source_start")
    )
    budgets, total_rates = _allocate_source_budgets(
        sources, schedules, volume, max_epochs
    )

    rows = salted_join(shuffled, budgets, "source", "row_number")
    rows = materialize(
        rows.withColumn("offset", F.col("start") - F.col("source_start"))
    )
    samples = rows.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    midpoint = (
        F.col("epoch") * F.col("source_size") + F.col("offset") + F.col("size") / 2
    )
    samples = samples.withColumn("due", midpoint).filter("size > 0 AND due < target")
    sequence = _with_positions(samples, total_rates).select(
        "row_number", "doc_id", "key", "size", "progress", *_TRAINING_ORDER
    )
    return Curriculum(
        rows.select("row_number", "doc_id", "source", "size", "source_size", "target"),
        materialize(sequence.orderBy(*_TRAINING_ORDER)),
    )


def apply_curriculum(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return the full rows of `docs`, once per sampled occurrence, sorted by position."""
    samples = with_documents(curriculum.sequence, docs, _curriculum_row_key())
    return samples.orderBy(*_TRAINING_ORDER).select("document.*")


def with_stored_row_number(df: DataFrame, name: str) -> DataFrame:
    """Add a zero-based row number that follows a Parquet table's write order.

    Spark reads a table's files in arbitrary order, so this is needed to recover its sort order.
    Rows not read directly from files get monotonically increasing ids, which may have gaps.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df.withColumn(name, F.monotonically_increasing_id())
    rows = df.select(F.struct("*"), metadata.file_path, metadata.row_index).toDF(
        "row", "file", "at"
    )
    files = scan_in_order(
        rows.groupBy("file").count(), [], ["file"], totals={"n": F.sum("count")}
    )
    numbered = F.col("row").withField(name, F.col("n") + F.col("at")).alias("row")
    # Safe to broadcast: one row per file, and the driver already holds the file listing.
    return rows.join(F.broadcast(files), "file").select(numbered).select("row.*")


def _curriculum_row_key() -> Column:
    return row_key("source", F.isnull("source"), "text")


def _cumulative_integrals(rates: Sequence) -> list:
    """Return the cumulative trapezoidal integral of `rates` at each point after the first."""
    return list(accumulate((left + right) / 2 for left, right in pairwise(rates)))


def _exact_sum(column: Column) -> Column:
    """Sum as decimals so the result is independent of row order; 0 if there are no values."""
    return F.coalesce(F.sum(column.cast("decimal(38, 12)")).cast("double"), F.lit(0.0))


def _allocate_source_budgets(
    sources: DataFrame, schedules: DataFrame, volume: float, max_epochs: int
) -> tuple[DataFrame, list[float]]:
    """Return each source's `target` and `rates` (its scaled schedule), and the total rates."""
    schedules = materialize(
        with_uniqueness_check(schedules.select("source", "weights"), ["source"])
    )
    num_points = _count_schedule_points(schedules)
    area = _cumulative_integrals([F.col("weights")[i] for i in range(num_points)])[-1]
    supply_cols = {
        "weight": F.coalesce(area, F.lit(0.0)),
        "cap": F.col("source_size") * max_epochs,
    }
    scheduled = lookup(sources, schedules, ["source"], nulls_equal=True)
    sources = materialize(scheduled.withColumns(supply_cols))

    target = F.least(F.col("weight") * _solve_words_per_weight(sources, volume), "cap")
    scale = F.try_divide("target", "weight")
    budgets = sources.withColumn("target", target).withColumn(
        "rates", F.transform("weights", lambda weight: weight * scale)
    )
    total_rates = budgets.agg(
        *[_exact_sum(F.col("rates")[i]) for i in range(num_points)]
    ).first()
    return budgets.drop("weights", "weight", "cap"), list(total_rates)


def _count_schedule_points(schedules: DataFrame) -> int:
    is_valid = F.forall("weights", lambda weight: F.coalesce(weight >= 0, F.lit(False)))
    length = F.when(is_valid, F.size("weights")).otherwise(0)
    min_length, max_length = schedules.agg(F.min(length), F.max(length)).first()
    if max_length is not None and (min_length != max_length or max_length < 2):
        raise ValueError(
            "schedules need equally many non-negative weights, and at least two"
        )
    return max_length or 2


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Find words per unit weight by water-filling, so uncapped sources cover any shortfall."""
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= F.col("cap")
        total_words, capped_words, uncapped_weight = sources.agg(
            _exact_sum(F.col("source_size")),
            _exact_sum(F.when(is_capped, F.col("cap"))),
            _exact_sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (volume * total_words - capped_words) / uncapped_weight)
            <= level
        ):
            return level
        level = next_level


def _with_positions(samples: DataFrame, total_rates: list[float]) -> DataFrame:
    """Add `progress`, where a source's demand reaches `due`, and `position`, total demand there."""
    num_spans = len(total_rates) - 1
    source_rates = F.col("rates")
    demand = F.array(
        F.lit(0.0), *_cumulative_integrals([source_rates[i] for i in range(num_spans)])
    )
    reached = F.filter(demand, lambda words: words <= F.col("due"))
    samples = samples.withColumn("span", F.size(reached) - 1)

    # Within a span, demand is `rate * fraction + slope * fraction**2 / 2`. Solve for `fraction`
    # with the numerically stable form of the quadratic formula.
    span, fraction = F.col("span"), F.col("part")
    remaining = F.col("due") - demand[span]
    rate = source_rates[span]
    slope = source_rates[span + 1] - source_rates[span]
    root = F.try_divide(
        2 * remaining,
        rate + F.sqrt(F.greatest(rate**2 + 2 * slope * remaining, F.lit(0.0))),
    )
    samples = samples.withColumn("part", F.coalesce(root, F.lit(0.0)))

    rates = F.lit(total_rates)
    offsets = F.lit([0.0, *_cumulative_integrals(total_rates)])
    words = (
        offsets[span]
        + rates[span] * fraction
        + (rates[span + 1] - rates[span]) * fraction**2 / 2
    )
    return samples.withColumns(
        {"progress": (span + fraction) / num_spans, "position": F.floor(words)}
    )
