"""Exact quantiles for datasets of any size.

Spark's ``percentile`` collects all values of a group in one task. That works for a typical store, but
not for the web shop, a forecast source or a whole table. Those use histogram refinement instead:

1. Count the values in narrow log-scale buckets. The counts are partially aggregated before the shuffle.
2. Use cumulative counts to find the bucket that contains each target rank.
3. Split only that bucket into progressively finer bins until the rank's bin has one distinct value.

Quantile q is linearly interpolated at position ``q * (n - 1)`` of the n sorted finite values. The input
is scanned more than once, so it should be materialized.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.sources.workspace import broadcast_if_small

# Maximum number of values per group to sort in one task, and maximum number of bins per range.
SORT_LIMIT = 100_000
CELL_LIMIT = 8_192

# Accuracy for ``percentile_approx`` where an estimate is enough. The rank error is at most 0.025%.
SKETCH_ACCURACY = 4_000

# Rounding to 9 of a double's 53 bits gives 256 buckets per power of two: a few thousand for real amounts.
_DROPPED_BITS = 44
_MAX_BUCKET_MAGNITUDE = 1e290


class _ValueRange(NamedTuple):
    """A column's range ``[low, high]``, with per-weight counts of values in it (``held``) and below it (``before``)."""

    column: str
    low: float
    high: float
    before: tuple[int, ...]
    held: tuple[int, ...]

    @property
    def through(self) -> tuple[int, ...]:
        """The cumulative count of values up to and including ``high``, per weight."""
        return tuple(map(sum, zip(self.before, self.held)))


def table_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Sequence[float],
    weight: str = "1",
    cell_limit: int = CELL_LIMIT,
) -> dict[str, list[float | None]]:
    """Compute each column's quantiles over the whole table, with None for columns that have no values.

    ``weight`` is each row's frequency weight. All columns share each pass, and only bin counts are collected.
    """
    return quantiles_by_weight(df, columns, quantiles, [weight], cell_limit)[0]


def quantiles_by_weight(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Sequence[float],
    weights: Sequence[str],
    cell_limit: int = CELL_LIMIT,
) -> list[dict[str, list[float | None]]]:
    """Compute :func:`table_quantiles` for several weight expressions in the same passes.

    Weights of 0 and 1 give the quantiles of row subsets, which may overlap.
    """

    def split_ranges(
        ranges: Sequence[_ValueRange],
    ) -> dict[_ValueRange, list[_ValueRange]]:
        bin_exprs = {
            r: (
                _refined_bin_expr(r, cell_limit)
                if any(r.held)
                else _coarse_bucket_expr()
            )
            for r in ranges
        }
        return _split_ranges(df, bin_exprs, weights)

    return _search_quantiles(split_ranges, columns, quantiles, len(weights))


def medians_from_counts(
    count_bins: Callable[[list[tuple[str, float, float, int]]], DataFrame],
    columns: Sequence[str],
) -> dict[str, float | None]:
    """Compute exact medians like :func:`table_medians`, but from per-task histograms.

    ``count_bins`` receives ranges as (column, low, high, value count); the initial ones are unbounded with count 0.
    It bins them and returns each task's ``span`` (range index), ``cell`` (bin), ``low``, ``high`` and ``held`` (count).
    """

    def split_ranges(
        ranges: Sequence[_ValueRange],
    ) -> dict[_ValueRange, list[_ValueRange]]:
        partial_counts = count_bins(
            [(r.column, r.low, r.high, *r.held) for r in ranges]
        )
        bins = partial_counts.groupBy("span", "cell").agg(
            F.min("low"), F.max("high"), F.sum("held")
        )
        return _counts_to_ranges(ranges, bins.drop("cell").collect())

    return {
        column: values[0]
        for column, values in _search_quantiles(split_ranges, columns, [0.5], 1)[
            0
        ].items()
    }


def _search_quantiles(
    split_ranges: Callable[
        [Sequence[_ValueRange]], dict[_ValueRange, list[_ValueRange]]
    ],
    columns: Sequence[str],
    quantiles: Sequence[float],
    weight_count: int,
) -> list[dict[str, list[float | None]]]:
    """Find quantiles by calling ``split_ranges`` until each target rank's bin has one distinct value."""
    zeros = (0,) * weight_count
    buckets = split_ranges(
        [_ValueRange(column, -math.inf, math.inf, zeros, zeros) for column in columns]
    )
    positions = {
        (weight_idx, value_range): [q * (value_count - 1) for q in quantiles]
        for value_range, bins in buckets.items()
        for weight_idx, value_count in enumerate(bins[-1].through)
        if value_count
    }
    rank_bins = {
        (weight_idx, value_range.column, rank): _find_bin_for_rank(
            weight_idx, rank, buckets[value_range]
        )
        for (weight_idx, value_range), targets in positions.items()
        for position in targets
        for rank in (math.floor(position), math.ceil(position))
    }
    while unresolved := {r for r in rank_bins.values() if r.low < r.high}:
        bins = split_ranges(sorted(unresolved))
        for (weight_idx, column, rank), value_range in rank_bins.items():
            if value_range in unresolved:
                rank_bins[weight_idx, column, rank] = _find_bin_for_rank(
                    weight_idx, rank, bins[value_range]
                )

    def interpolate_at(weight_idx: int, column: str, position: float) -> float:
        low_rank = math.floor(position)
        high_rank = math.ceil(position)
        lower = rank_bins[weight_idx, column, low_rank].low
        upper = rank_bins[weight_idx, column, high_rank].low
        return (
            lower
            if lower == upper
            else (high_rank - position) * lower + (position - low_rank) * upper
        )

    results = [{column: [None] * len(quantiles) for column in columns} for _ in zeros]
    for (weight_idx, value_range), targets in positions.items():
        results[weight_idx][value_range.column] = [
            interpolate_at(weight_idx, value_range.column, p) for p in targets
        ]
    return results


def table_medians(
    df: DataFrame, columns: Sequence[str], weight: str = "1"
) -> dict[str, float | None]:
    """Compute each column's median over the whole table; see :func:`table_quantiles`."""
    return {
        column: values[0]
        for column, values in table_quantiles(df, columns, [0.5], weight).items()
    }


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Return the keys, ``value_count`` and one column per named quantile for each group with finite values.

    Groups of up to ``sort_limit`` values are sorted, and larger ones use histogram refinement. Both
    methods support any number of groups.
    """
    values = df.selectExpr(*keys, f"double({column}) AS value").filter(
        "abs(value) < double('inf')"
    )
    group_sizes = values.groupBy(*keys).count()
    min_size, max_size = group_sizes.agg(F.min("count"), F.max("count")).first()
    if max_size is None or max_size <= sort_limit:
        return _quantiles_by_sorting(values, keys, quantiles)
    if min_size > sort_limit:
        return _quantiles_by_counting(values, keys, quantiles, sort_limit)

    large_groups = broadcast_if_small(group_sizes.filter(F.col("count") > sort_limit))
    small_df, large_df = (
        _null_safe_join(values, large_groups, keys, how)
        for how in ("left_anti", "left_semi")
    )
    return _quantiles_by_sorting(small_df, keys, quantiles).unionByName(
        _quantiles_by_counting(large_df, keys, quantiles, sort_limit)
    )


def _coarse_bucket_expr() -> str:
    """Build SQL that rounds ``value`` to its leading bits by Veltkamp splitting. It is non-decreasing in ``value``."""
    clamped = (
        f"least(greatest(value, {-_MAX_BUCKET_MAGNITUDE}), {_MAX_BUCKET_MAGNITUDE})"
    )
    scaled = f"{clamped} * {2**_DROPPED_BITS + 1}D"
    return f"{scaled} - ({scaled} - {clamped})"


def _equal_width_bin_expr(low: str, high: str, num_bins: int) -> str:
    """Build SQL for the equal-width bin index of ``value``. ``high`` gets its own bin, so ranges always shrink."""
    return f"floor(try_divide(value - {low}, {high} - {low}) * {num_bins - 1})"


def _count_bins(
    values: DataFrame, bin_keys: Sequence[str], weights: Sequence[str] = ("1",)
) -> DataFrame:
    aggregates = (
        "min(value) AS low",
        "max(value) AS high",
        *[f"sum({weight}) AS held" for weight in weights],
    )
    return values.groupBy(*bin_keys).agg(*map(F.expr, aggregates))


def _refined_bin_expr(value_range: _ValueRange, cell_limit: int) -> str:
    if sum(value_range.held) <= cell_limit:
        return "value"
    return _equal_width_bin_expr(
        f"double('{value_range.low}')", f"double('{value_range.high}')", cell_limit
    )


def _split_ranges(
    df: DataFrame, bin_expr_by_range: Mapping[_ValueRange, str], weights: Sequence[str]
) -> dict[_ValueRange, list[_ValueRange]]:
    """Return each range's non-empty bins in ascending order, counted in one pass over the table."""
    ranges = list(bin_expr_by_range)
    bin_exprs = list(bin_expr_by_range.values())
    in_range_sql = ", ".join(
        f"if({column} >= double('{low}') AND {column} <= double('{high}'), double({column}), NULL)"
        for column, low, high, _, _ in ranges
    )
    cases = " ".join(
        f"WHEN {range_idx} THEN {expr}" for range_idx, expr in enumerate(bin_exprs)
    )
    bin_expr = bin_exprs[0] if len(set(bin_exprs)) == 1 else f"CASE span {cases} END"
    weight_cols = {
        f"weight_{i}": F.expr(f"greatest({weight}, 0)")
        for i, weight in enumerate(weights)
    }
    values = (
        df.withColumns(weight_cols)
        .selectExpr(f"posexplode(array({in_range_sql})) AS (span, value)", *weight_cols)
        .filter(f"abs(value) < double('inf') AND {' + '.join(weight_cols)} > 0")
        .withColumn("cell", F.expr(bin_expr))
    )
    return _counts_to_ranges(
        ranges,
        _count_bins(values, ["span", "cell"], list(weight_cols)).drop("cell").collect(),
    )


def _counts_to_ranges(
    ranges: Sequence[_ValueRange], counts: Iterable[tuple]
) -> dict[_ValueRange, list[_ValueRange]]:
    bins_by_range = defaultdict(list)
    for range_idx, low, high, *bin_counts in sorted(counts):
        value_range = ranges[range_idx]
        bins = bins_by_range[ranges[range_idx]]
        counts_below = bins[-1].through if bins else value_range.before
        bins.append(
            _ValueRange(value_range.column, low, high, counts_below, tuple(bin_counts))
        )
    return bins_by_range


def _find_bin_for_rank(
    weight_idx: int, rank: int, bins: Sequence[_ValueRange]
) -> _ValueRange:
    return next(b for b in bins if rank < b.through[weight_idx])


def _quantiles_by_sorting(
    values: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    percentiles = values.groupBy(*keys).agg(
        F.count("*").alias("value_count"),
        F.percentile("value", [float(q) for q in quantiles.values()]).alias("found"),
    )
    quantile_exprs = [f"found[{i}] AS {name}" for i, name in enumerate(quantiles)]
    return percentiles.selectExpr(*keys, "value_count", *quantile_exprs)


def _quantiles_by_counting(
    values: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    sort_limit: int,
) -> DataFrame:
    """Compute quantiles like :func:`table_quantiles`, tracking ranges in a DataFrame with a row per group and rank."""
    values = values.withColumn("band", F.expr(_coarse_bucket_expr()))
    ranges = broadcast_if_small(_find_rank_buckets(values, keys, quantiles))
    while not ranges.filter(f"held > {sort_limit} AND low < high").isEmpty():
        ranges = broadcast_if_small(
            _narrow_ranges(
                ranges, values, keys, _equal_width_bin_expr("low", "high", CELL_LIMIT)
            )
        )
    ranked_values = _narrow_ranges(ranges, values, keys, cell="value")
    return ranked_values.groupBy(*keys, "value_count").agg(
        *[_interpolate(quantile).alias(name) for name, quantile in quantiles.items()]
    )


def _find_rank_buckets(
    values: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    ranks = ", ".join(
        f"floor({_position(q)}), ceil({_position(q)})" for q in quantiles.values()
    )
    group_size = F.sum("held").over(Window.partitionBy(*keys))
    return _filter_bins_containing_rank(
        _count_bins(values, [*keys, "band"])
        .withColumns(
            {"value_count": group_size, "before": _cumulative_count_below(keys)}
        )
        .withColumn("rank", F.expr(f"explode(array_distinct(array({ranks})))"))
    )


def _narrow_ranges(
    ranges: DataFrame, values: DataFrame, keys: Sequence[str], cell: str
) -> DataFrame:
    """Bin each range by ``cell``, which must be non-decreasing in ``value``, and keep the target rank's bin."""
    in_range_df = (
        _null_safe_join(values, ranges, [*keys, "band"], "inner")
        .filter("value >= low AND value <= high")
        .selectExpr("other.*", "value", f"{cell} AS cell")
    )
    bins = _count_bins(
        in_range_df, [*keys, "band", "rank", "value_count", "before", "cell"]
    ).drop("cell")
    return _filter_bins_containing_rank(
        bins.withColumn(
            "before", F.col("before") + _cumulative_count_below([*keys, "rank"])
        )
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on the keys using null-safe equality."""
    join_condition = " AND ".join(f"own.{name} <=> other.{name}" for name in keys)
    return left.alias("own").join(right.alias("other"), F.expr(join_condition), how)


def _cumulative_count_below(keys: Sequence[str]) -> Column:
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("held").over(cumulative_window) - F.col("held")


def _filter_bins_containing_rank(bins: DataFrame) -> DataFrame:
    return bins.filter("rank >= before AND rank < before + held")


def _position(quantile: float) -> str:
    return f"((value_count - 1) * {float(quantile)!r}D)"


def _interpolate(quantile: float) -> Column:
    """Interpolate with the same arithmetic as ``percentile``, so rounding does not depend on group size."""
    position = _position(quantile)
    lower, upper = (
        f"max(low) FILTER (WHERE rank = {round_fn}({position}))"
        for round_fn in ("floor", "ceil")
    )
    interpolated = f"(ceil({position}) - {position}) * {lower} + ({position} - floor({position})) * {upper}"
    return F.expr(f"if({lower} = {upper}, {lower}, {interpolated})")
