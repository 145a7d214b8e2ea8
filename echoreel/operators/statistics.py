"""Exact descriptive statistics of numeric columns, used for exploratory plots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoreel.functions.numbers import correlation_from_sums, log_metric, or_zero, total
from echoreel.operators.frames import strings_to_dataframe
from echoreel.session import checkpoint_dataframe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
BINS = 30
SKETCH_ACCURACY = 10_000

# Maps the name of each output count column to the weight that each input row contributes.
Weights = Mapping[str, Column]


def describe_numeric(
    df: DataFrame, columns: Sequence[str], accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std``, min, max and exact quartiles for each column.

    Quartiles are interpolated. Spark's exact ``percentile`` collects all values in one task, so a
    sketch is used to bound each quartile first. A second pass counts the values below the bounds
    and sorts only those within them, a fraction of the rows on the order of ``1 / accuracy``. The
    result does not depend on ``accuracy``.
    """
    metrics = checkpoint_dataframe(df.select(*columns))
    values = metrics.unpivot([], list(columns), "metric", "value").dropna()
    # The sketch's relative rank error is at most 1 / accuracy. Given enough rows, doubling it also
    # covers the adjacent value needed for interpolation. Small columns use their full range.
    margin = 2 / accuracy
    percentiles = [
        min(max(p + offset, 0.0), 1.0)
        for p in QUARTILES.values()
        for offset in (-margin, margin)
    ]
    summary = checkpoint_dataframe(
        values.groupBy("metric").agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
            F.percentile_approx("value", percentiles, accuracy).alias("edges"),
        )
    )
    is_small = F.col("n") < 4 * accuracy
    bounds = [
        F.struct(
            F.lit(name).alias("quartile"),
            ((F.col("n") - 1) * p).alias("position"),
            F.when(is_small, F.col("minimum"))
            .otherwise(F.col("edges")[2 * i])
            .alias("low"),
            F.when(is_small, F.col("maximum"))
            .otherwise(F.col("edges")[2 * i + 1])
            .alias("high"),
        )
        for i, (name, p) in enumerate(QUARTILES.items())
    ]
    quartiles = _values_at_positions(
        values, summary.select("metric", F.inline(F.array(*bounds)))
    )
    return (
        strings_to_dataframe(df.sparkSession, "metric", columns)
        .join(summary.join(quartiles, "metric"), "metric", "left")
        .select(
            "metric",
            or_zero("n").alias("n"),
            "mean",
            "std",
            "minimum",
            *QUARTILES,
            "maximum",
        )
    )


def _values_at_positions(values: DataFrame, bounds: DataFrame) -> DataFrame:
    """Interpolate the value at each ``position``; it must lie between ``low`` and ``high``."""
    value = F.col("value")
    position = F.col("position")
    cumulative_count = F.col("up_to")
    group_keys = ["metric", "quartile", "position"]
    cumulative_window = Window.partitionBy("metric", "quartile").orderBy(value)
    # Each column has three ranges. Values below a range are grouped under null, which sorts first.
    value_counts = (
        values.join(F.broadcast(bounds), "metric")
        .filter(value <= F.col("high"))
        .groupBy(*group_keys, F.when(value >= F.col("low"), value).alias("value"))
        .count()
        .withColumn("up_to", F.sum("count").over(cumulative_window))
    )
    lower = F.min(F.when(cumulative_count > F.floor(position), value)).cast("double")
    upper = F.min(F.when(cumulative_count > F.ceil(position), value)).cast("double")
    interpolated = value_counts.groupBy(*group_keys).agg(
        (lower + (upper - lower) * (position % 1)).alias("value")
    )
    return interpolated.groupBy("metric").agg(
        *(
            F.max(F.when(F.col("quartile") == name, value)).alias(name)
            for name in QUARTILES
        )
    )


def histogram(
    df: DataFrame, columns: Sequence[str], weights: Weights, bins: int = BINS
) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins.

    The last bin includes the maximum. A constant column has one bin and an empty column has none.
    """
    metrics = _materialize_metrics(df, {name: F.col(name) for name in columns}, weights)
    min_max = _collect_min_max(metrics, columns)
    bin_structs = [
        F.struct(
            F.lit(name).alias("metric"),
            F.lit(low).cast("double").alias("low"),
            F.lit(None if low is None else float(high - low))
            .cast("double")
            .alias("span"),
            _bin_index(F.col(name), low, high, bins).alias("bin"),
        )
        for name, (low, high) in min_max.items()
    ]
    bin_counts = (
        metrics.select(F.inline(F.array(*bin_structs)), *weights)
        .dropna(subset="bin")
        .groupBy("metric", "low", "span", "bin")
        .agg(F.struct(*(total(name).alias(name) for name in weights)).alias("counts"))
        .groupBy("metric", "low", "span")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "counts"))).alias(
                "by_bin"
            )
        )
    )
    low = F.col("low")
    span = F.col("span")
    bin_idx = F.col("bin")
    all_bins = F.sequence(F.lit(0), F.when(span > 0, bins - 1).otherwise(0))
    return bin_counts.withColumn("bin", F.explode(all_bins)).select(
        "metric",
        "bin",
        (low + bin_idx * span / bins).alias("bin_start"),
        (low + (bin_idx + 1) * span / bins).alias("bin_end"),
        *(
            or_zero(F.try_element_at("by_bin", bin_idx)[name]).alias(name)
            for name in weights
        ),
    )


def pair_density(
    df: DataFrame, columns: Sequence[str], weights: Weights, bins: int = BINS
) -> DataFrame:
    """Return the non-empty 2D histogram bins of each column pair, on ``raw`` and ``log`` scales."""
    scaled = {f"raw_{name}": F.col(name) for name in columns}
    scaled |= {f"log_{name}": log_metric(F.col(name)) for name in columns}
    metrics = _materialize_metrics(df, scaled, weights)
    min_max = _collect_min_max(metrics, list(scaled))
    binned = metrics.withColumns(
        {name: _bin_index(F.col(name), *min_max[name], bins) for name in scaled}
    )

    # Aggregate by grid index and add labels afterwards, so the hot loop only handles integers.
    grids = [
        [scale, x, y] for scale in ("raw", "log") for x, y in combinations(columns, 2)
    ]
    cells = [
        F.struct(
            F.col(f"{scale}_{x}").alias("bin_x"), F.col(f"{scale}_{y}").alias("bin_y")
        )
        for scale, x, y in grids
    ]
    cell_counts = (
        binned.select(F.posexplode(F.array(*cells)).alias("grid", "cell"), *weights)
        .select("grid", "cell.*", *weights)
        .dropna(subset=["bin_x", "bin_y"])
        .groupBy("grid", "bin_x", "bin_y")
        .agg(*(total(name).alias(name) for name in weights))
    )
    grid = F.lit(grids)[F.col("grid")]
    labels = (
        grid[i].alias(name) for i, name in enumerate(("scale", "metric_x", "metric_y"))
    )
    return cell_counts.select(*labels, "bin_x", "bin_y", *weights)


def _materialize_metrics(
    df: DataFrame, metrics: Mapping[str, Column], weights: Weights
) -> DataFrame:
    """Checkpoint only the metrics and weights, as binning takes two passes: min/max, then bins."""
    expressions = {**metrics, **weights}
    return checkpoint_dataframe(
        df.select(*(expr.alias(name) for name, expr in expressions.items()))
    )


def _collect_min_max(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    row = df.agg(*(F.struct(F.min(name), F.max(name)) for name in columns)).first()
    return {name: tuple(pair) for name, pair in zip(columns, row)}


def _bin_index(
    value: Column, low: float | None, high: float | None, bins: int
) -> Column:
    if low == high:
        bin_idx = F.lit(0)
    elif isinstance(low, int):
        # Use exact integer division, casting to decimal if the product would overflow 64 bits.
        dtype = "long" if (high - low) * bins < 2**63 else "decimal(20,0)"
        span = F.lit(high).cast(dtype) - low
        bin_idx = F.call_function("div", (value.cast(dtype) - low) * bins, span)
    else:
        bin_idx = F.floor((value - low) * bins / (high - low))
    return F.when(value.isNotNull(), F.least(bin_idx, F.lit(bins - 1)).cast("int"))


def log_transform_metrics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply ``ln(1 + x)`` to count columns, replacing non-positive values with null."""
    return df.withColumns({name: log_metric(F.col(name)) for name in columns})


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], grains: Mapping[str, Column]
) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair, using pairwise-complete rows.

    ``grains`` maps each grain name to a frequency weight, the number of observations a row
    represents. Rather than being replicated, rows with equal weights are aggregated with Spark's
    numerically stable co-moments, and the few summaries are then merged around their overall mean.
    """
    pairs = [list(pair) for pair in combinations_with_replacement(columns, 2)]
    points = [F.struct(F.col(x).alias("x"), F.col(y).alias("y")) for x, y in pairs]
    weights = (weight.cast("long").alias(name) for name, weight in grains.items())
    summaries = (
        df.select(F.posexplode(F.array(*points)).alias("pair", "point"), *weights)
        .select("pair", "point.*", *grains)
        .dropna(subset=["x", "y"])
        .groupBy("pair", *grains)
        .agg(
            F.count("*").alias("rows"),
            F.regr_sxy("y", "x").alias("sxy"),
            F.regr_sxx("y", "x").alias("sxx"),
            F.regr_syy("y", "x").alias("syy"),
            *(F.avg(axis).alias(f"mean_{axis}") for axis in "xy"),
            *(F.min(axis).alias(f"min_{axis}") for axis in "xy"),
            *(F.max(axis).alias(f"max_{axis}") for axis in "xy"),
        )
    )
    weights_by_grain = F.map_from_arrays(F.lit(list(grains)), F.array(*grains))
    weighted = summaries.select(
        "*", F.explode(weights_by_grain).alias("grain", "weight")
    )
    correlations = _combine_summaries(weighted.filter(F.col("weight") > 0))

    cells = strings_to_dataframe(df.sparkSession, "grain", list(grains))
    cells = cells.select("grain", F.posexplode(F.lit(pairs)).alias("pair", "names"))
    symmetric_pairs = F.array_distinct(F.array("names", F.reverse("names")))
    return (
        cells.withColumn("names", F.explode(symmetric_pairs))
        .join(correlations, ["grain", "pair"], "left")
        .select(
            "grain",
            F.col("names")[0].alias("metric_x"),
            F.col("names")[1].alias("metric_y"),
            or_zero("n").alias("n"),
            "correlation",
        )
    )


def _combine_summaries(summaries: DataFrame) -> DataFrame:
    pair_window = Window.partitionBy("grain", "pair")
    weighted_count = F.col("weight") * F.col("rows")

    def mean_offset(axis: str) -> Column:
        mean = F.col(f"mean_{axis}")
        return mean - F.sum(weighted_count * mean).over(pair_window) / F.sum(
            weighted_count
        ).over(pair_window)

    def comoment(a: str, b: str) -> Column:
        between_groups = weighted_count * F.col(f"offset_{a}") * F.col(f"offset_{b}")
        return F.sum(F.col("weight") * F.col(f"s{a}{b}") + between_groups)

    has_variance = (F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))
    correlation = correlation_from_sums(
        comoment("x", "y"), comoment("x", "x"), comoment("y", "y")
    )
    return (
        summaries.withColumns({f"offset_{axis}": mean_offset(axis) for axis in "xy"})
        .groupBy("grain", "pair")
        .agg(
            F.sum(weighted_count).alias("n"),
            F.when(has_variance, correlation).alias("correlation"),
        )
    )
