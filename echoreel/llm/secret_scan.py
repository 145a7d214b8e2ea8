"""Detect credentials in a corpus and distinguish live secrets from examples by ownership.

A leaked key belongs to one owner, whereas a value shared by many owners was copied from
documentation or a template. The scan runs entirely in Spark SQL, and only hashes of the values are
persisted or shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoreel.functions.json_values import evaluate_once
from echoreel.llm.tables import deduplicate_by_key, skew_safe_join
from echoreel.session import materialize


class Detector(NamedTuple):
    """A regex rule for one kind of secret.

    Capture ``group`` of ``pattern`` must end where the match ends. The captured value is a
    candidate if it has at least ``shortest`` characters.
    """

    kind: str
    pattern: str
    group: int
    shortest: int


# Patterns that are reported regardless of ownership.
PLAIN_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        shortest=12,
    ),
    Detector("access", "AKIA[A-Z0-9]+", group=0, shortest=18),
    Detector("hex", "[0-9a-f]{16,}", group=0, shortest=16),
)
# Catch-all for random-looking tokens, reported only when classified as live.
OPAQUE = Detector("opaque", "[A-Za-z0-9_+-]{24,}", group=0, shortest=24)
DETECTORS = (*PLAIN_DETECTORS, OPAQUE)

EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 10

# A value is a placeholder if it matches this pattern or has too few distinct characters.
_PLACEHOLDER = (
    r"(?i)example|sample|placeholder|changeme|dummy|redacted|your[_-]|xxxx|12345678"
)
_MIN_CHARACTERS = 6


def scan_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Return each ``doc_id`` with its ``findings``, sorted by start, then ``DETECTORS`` order.

    A finding contains the ``kind``, the value's ``start`` and exclusive ``end`` in code points, the
    ``match_start`` (the keyword's offset for an assignment), the number of distinct ``owners`` and
    ``repositories`` with the same value across the corpus, and a ``verdict``:

    - ``example`` if the value has at least ``example_owners`` owners, or has multiple owners and
      appears in at least ``example_repositories`` repositories;
    - otherwise ``placeholder`` if it looks like a dummy value;
    - otherwise ``live``.

    Texts are scanned without truncation; null and empty texts have no findings. A null owner or
    repository counts as a distinct value. Rows with a null id are dropped, and duplicate ids keep
    the greatest text. Other columns are ignored. Empty input produces empty output.
    """
    scanned_df = deduplicate_by_key(docs).select(
        "doc_id",
        owner.alias("owner"),
        repository.alias("repository"),
        F.concat(*map(_extract_matches, DETECTORS)).alias("matches"),
    )
    scanned_df = materialize(scanned_df, "secret_candidates")
    candidates_df = _locate_valid_matches(scanned_df)
    usage_df = materialize(_count_secret_usage(candidates_df), "secret_ownership")

    is_example = (F.col("owners") >= example_owners) | (
        (F.col("owners") > 1) & (F.col("repositories") >= example_repositories)
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("made_up"), "placeholder")
        .otherwise("live")
    )
    fields = (
        "kind",
        "start",
        "end",
        "verdict",
        "owners",
        "repositories",
        "match_start",
    )
    finding = F.struct(*fields).alias("finding")
    kind_rank = F.array_position(
        F.lit([detector.kind for detector in DETECTORS]), F.col("kind")
    )
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", kind_rank, finding))
    )["finding"]
    findings_df = (
        skew_safe_join(candidates_df, usage_df, ["digest"], ["doc_id"], counts=usage_df)
        .withColumn("verdict", verdict)
        .filter((F.col("kind") != OPAQUE.kind) | (F.col("verdict") == "live"))
        .groupBy("doc_id")
        .agg(sorted_findings.alias("findings"))
    )
    all_docs_df = scanned_df.select("doc_id").join(findings_df, "doc_id", "left")
    return all_docs_df.withColumn("findings", F.coalesce("findings", F.array()))


def _extract_matches(detector: Detector) -> Column:
    """Extract all matches for a detector, flagging valid candidates as ``sound``.

    ``advance`` is the distance from the end of the previous match to the end of this one.
    """
    text = F.coalesce("text", F.lit(""))
    pattern = detector.pattern

    def build_struct(match: Column, gap: Column) -> Column:
        value = (
            F.regexp_extract(match, pattern, detector.group)
            if detector.group
            else match
        )
        is_valid = F.length(value) >= detector.shortest
        if detector is OPAQUE:
            is_valid &= (
                value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
            )
        has_few_distinct_chars = (
            F.size(F.array_distinct(F.split(value, ""))) < _MIN_CHARACTERS
        )
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            (F.length(gap) + F.length(match)).alias("advance"),
            F.length(value).alias("length"),
            F.length(match).alias("match_length"),
            is_valid.alias("sound"),
            (has_few_distinct_chars | value.rlike(_PLACEHOLDER)).alias("made_up"),
            F.unhex(F.sha2(value, 256)).alias("digest"),
        )

    def build_structs(hits: Column) -> Column:
        # Spark does not return match offsets, so derive them from the text between matches.
        gaps = F.slice(F.split(text, pattern), 1, F.size(hits))
        return F.zip_with(
            hits, F.when(F.size(hits) > 0, gaps).otherwise(hits), build_struct
        )

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), build_structs)


def _locate_valid_matches(scanned_df: DataFrame) -> DataFrame:
    """Return one row per valid match, with the offsets of the match and its captured value."""
    matches_df = scanned_df.select(
        "doc_id", "owner", "repository", F.posexplode("matches")
    )
    match_window = Window.partitionBy("doc_id", "kind").orderBy("pos")
    return (
        matches_df.select("*", "col.*")
        .withColumn("end", F.sum("advance").over(match_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .filter("sound")
    )


def _count_secret_usage(candidates_df: DataFrame) -> DataFrame:
    """Count the ``owners``, ``repositories`` and occurrences (``count``) of each ``digest``.

    Aggregation runs in stages, so even a hot key contributes only a few rows per task.
    """
    return (
        candidates_df.groupBy("digest", "owner", "repository")
        .count()
        .groupBy("digest", "owner")
        .agg(F.count("*").alias("repositories"), F.sum("count").alias("count"))
        .groupBy("digest")
        .agg(
            F.count("*").alias("owners"),
            F.sum("repositories").alias("repositories"),
            F.sum("count").alias("count"),
        )
    )
