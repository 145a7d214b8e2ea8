"""Tests for query plan scalability: skew handling, predicate pushdown and shuffles."""

import re

import pytest
from pyspark.sql import functions as F

from echoreel.operators.joins import prefilter_by_ids, salted_join
from echoreel.plans import (
    audit,
    curation,
    engagement,
    generation,
    ingest,
    text,
    vectors,
)
from tests.support import (
    assert_same_rows,
    largest_partition_fraction,
    get_physical_plan,
)

NATIVE_QUERIES = [
    ingest.comments_of_top_videos,
    curation.quality_verdict,
    audit.orphan_comments,
    engagement.join_video_comments,
    engagement.log_metric_correlations,
    text.cleaning_loss,
    text.chunk_fixed,
    generation.extract_faqs,
    generation.build_chat_messages,
]


@pytest.fixture
def facts(spark):
    """Return skewed rows: a third have key 0, a few have null keys; keys >= 500 are unmatched."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") > 10, F.col("id") % 601)
    return spark.range(6_000).select(F.col("id").alias("fact"), key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(-5, 500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )


@pytest.mark.parametrize("rows_per_slice", [1, 50])
@pytest.mark.parametrize("how", ["inner", "left", "right"])
@pytest.mark.usefixtures("as_if_large")
def test_salted_join_matches_unsalted_join_and_reduces_skew(
    facts, lookup, how, rows_per_slice
):
    unsalted = facts.join(lookup, "key", how)
    salted = salted_join(facts, lookup, ["key"], ["fact"], how, rows_per_slice)
    assert_same_rows(salted, unsalted)
    assert (
        largest_partition_fraction(salted)
        < 1 / 4
        < 1 / 3
        < largest_partition_fraction(unsalted)
    )


@pytest.mark.usefixtures("as_if_large")
def test_prefilter_keeps_all_matching_rows_without_shuffling_them(facts, lookup):
    filtered = prefilter_by_ids(facts, lookup, "key")
    assert_same_rows(filtered.join(lookup, "key"), facts.join(lookup, "key"))
    assert filtered.where("key >= 500").isEmpty()
    assert "Exchange" not in get_physical_plan(filtered).split("BroadcastExchange")[0]


@pytest.mark.parametrize("query", NATIVE_QUERIES, ids=lambda query: query.__name__)
def test_native_queries_avoid_python_udfs_and_use_only_equi_joins(
    spark, data_dir, query
):
    plan = get_physical_plan(query(spark, data_dir))
    assert not re.search("Python|Arrow|Pandas|CartesianProduct|NestedLoopJoin", plan)


def test_curation_pushes_down_filters_and_deduplicates_before_its_single_shuffle(
    spark, data_dir
):
    _, before_shuffle = get_physical_plan(
        curation.curate_comments(spark, data_dir)
    ).split("Exchange")
    assert "partial_max" in before_shuffle
    assert "PushedFilters: [IsNotNull(comment_id)]" in before_shuffle


def test_top_videos_per_channel_applies_window_group_limit_before_shuffle(
    spark, data_dir
):
    plan = get_physical_plan(engagement.top_videos_per_channel(spark, data_dir))
    assert re.search("WindowGroupLimit .* 100, Partial", plan)


def test_search_shuffles_hits_but_not_the_corpus(spark, data_dir):
    _, corpus_side = get_physical_plan(vectors.cosine_top_k(spark, data_dir)).split(
        "MapInArrow"
    )
    assert "Exchange" not in corpus_side


def test_text_deduplication_does_not_read_vectors(spark, data_dir):
    assert "embedding" not in get_physical_plan(
        vectors.dedup_corpus_text(spark, data_dir)
    )
