"""Define and evaluate data quality rules, and summarise the results for alerting."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A share between 0 and 1 that must reach a threshold.

    ``is_unique`` measures different values among the non-null ones. ``is_complete`` and
    ``completeness`` measure non-null values among all rows.
    """

    kind: str
    column: str
    threshold: float = 1.0

    def __post_init__(self) -> None:
        if self.kind not in ("is_complete", "is_unique", "completeness"):
            raise ValueError(f"Unknown kind of rule: {self.kind}")
        if not 0 <= self.threshold <= 1:
            raise ValueError(
                f"A threshold is a share between 0 and 1, not {self.threshold}"
            )

    def metric(
        self, row_filter: Column | None = None, unique_cols: Sequence[str] = ()
    ) -> Column:
        """Aggregate the ratio over rows matching ``row_filter`` (default: all); null if none match.

        Pass columns that the rows were just grouped by as ``unique_cols`` to skip a second shuffle.
        """
        row_filter = F.lit(True) if row_filter is None else row_filter
        values = F.when(row_filter, F.col(self.column))
        if self.kind != "is_unique":
            return F.try_divide(F.count(values), F.count_if(row_filter))
        count_distinct = F.count if self.column in unique_cols else F.count_distinct
        return F.try_divide(count_distinct(values), F.count(values))

    def result(self, metric: Column) -> Column:
        """Return a struct with the rule, its metric and a ``passed`` flag."""
        return F.struct(
            F.lit(self.kind).alias("rule"),
            F.lit(self.column).alias("column_name"),
            metric.alias("metric"),
            F.lit(float(self.threshold)).alias("threshold"),
            F.coalesce(metric >= self.threshold, F.lit(False)).alias("passed"),
        )


RuleSets = Mapping[str, Sequence[Rule]]

DEFAULT_RULES: RuleSets = {
    "channel": (
        Rule("is_complete", "channel_id"),
        Rule("is_unique", "channel_id"),
        Rule("completeness", "published_at", 0.9),
    ),
    "video": (
        Rule("is_complete", "video_id"),
        Rule("is_unique", "video_id"),
        Rule("completeness", "published_at", 0.9),
        Rule("completeness", "total_seconds", 0.9),
    ),
    "comment": (
        Rule("is_complete", "comment_id"),
        Rule("is_unique", "comment_id"),
        Rule("completeness", "published_at", 0.9),
    ),
}


def rules_from_json(text: str) -> RuleSets:
    """Parse rule sets such as ``{"video": [{"kind": "is_unique", "column": "video_id"}]}``.

    Datasets omitted from the JSON keep their default rules.
    """
    overrides = {
        name: [Rule(**rule) for rule in rules]
        for name, rules in json.loads(text).items()
    }
    return {**DEFAULT_RULES, **overrides}


def named_rules(rules: RuleSets, dataset: str) -> dict[str, Rule]:
    """Return a dataset's rules, keyed by metric column name."""
    if not rules.get(dataset):
        raise ValueError(f"No quality rules are given for {dataset}")
    return {f"metric_{index}": rule for index, rule in enumerate(rules[dataset])}


def rule_results(rules_by_metric: Mapping[str, Rule]) -> Column:
    """Build an array of rule results from the metric columns defined by ``named_rules``."""
    return F.array(
        *(rule.result(F.col(name)) for name, rule in rules_by_metric.items())
    )


def evaluate_rules(
    df: DataFrame,
    dataset: str,
    rule_sets: RuleSets = DEFAULT_RULES,
    per: Sequence[str] = ("run_id",),
    expected: DataFrame | None = None,
) -> DataFrame:
    """Evaluate a dataset's rules in a single aggregation, returning one row per group and rule.

    ``expected`` lists the groups that should have rows. An empty group gets null metrics and fails
    every rule instead of being omitted from the report.
    """
    rules = named_rules(rule_sets, dataset)
    metrics = df.groupBy(*per).agg(
        *(rule.metric().alias(name) for name, rule in rules.items())
    )
    if expected is not None:
        metrics = expected.select(*per).distinct().join(metrics, list(per), "left")
    return metrics.select(
        *per, F.lit(dataset).alias("dataset"), F.inline(rule_results(rules))
    )


def summarize_rule_results(
    results: DataFrame, per: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Summarise failed rules per group and dataset, with dataset- and group-level pass flags."""
    failed = ~F.col("passed")
    failure_label = F.when(failed, F.concat_ws(":", "rule", "column_name"))
    summary = results.groupBy(*per, "dataset").agg(
        F.count("*").cast("int").alias("rules"),
        F.count_if(failed).cast("int").alias("failed_rules"),
        F.sort_array(F.collect_list(failure_label)).alias("failures"),
        F.bool_and("passed").alias("passed"),
    )
    return summary.withColumn(
        "run_passed", F.bool_and("passed").over(Window.partitionBy(*per))
    )
