"""Tests comparing the named queries with independent reference implementations in DuckDB SQL."""

import pytest

from echoreel.plans import (
    audit,
    audit_sql,
    curation,
    curation_sql,
    engagement,
    engagement_sql,
    generation,
    generation_sql,
    ingest,
    ingest_sql,
    text,
    text_sql,
    vectors,
    vectors_sql,
)
from tests.support import assert_same_rows

FULL_RESULT_CASES = [
    (ingest.flatten_channels, ingest_sql.CHANNEL_RECORDS),
    (ingest.flatten_playlist_items, ingest_sql.PLAYLIST_ITEMS),
    (ingest.flatten_videos, ingest_sql.VIDEO_RECORDS),
    (ingest.flatten_comments, ingest_sql.COMMENT_RECORDS),
    (ingest.resolve_channel_uploads, ingest_sql.CHANNEL_UPLOADS),
    (ingest.comments_of_top_videos, ingest_sql.TOP_VIDEO_COMMENTS),
    (ingest.follow_playlist_pages, ingest_sql.PLAYLIST_ENDINGS),
    (ingest.response_health, ingest_sql.RESPONSE_OUTCOMES),
    (ingest.uploads_without_details, ingest_sql.UPLOADS_WITHOUT_DETAILS),
    (ingest.weekly_refresh, ingest_sql.REFRESHED_VIDEOS),
    (curation.curate_channels, curation_sql.CURATED_CHANNELS),
    (curation.curate_videos, curation_sql.CURATED_VIDEOS),
    (curation.curate_comments, curation_sql.CURATED_COMMENTS),
    (curation.current_videos, curation_sql.CURRENT_VIDEOS),
    (curation.current_comments, curation_sql.CURRENT_COMMENTS),
    (curation.curate_run, curation_sql.CURATION_ROW_COUNTS),
    (curation.catalog_channel_totals, curation_sql.CHANNEL_TOTALS),
    (curation.quality_raw, curation_sql.RAW_RULE_RESULTS),
    (curation.quality_curated, curation_sql.CURATED_RULE_RESULTS),
    (curation.quality_verdict, curation_sql.QUALITY_VERDICTS),
    (audit.table_shapes, audit_sql.TABLE_SHAPES),
    (audit.null_profile, audit_sql.NULL_PROFILE),
    (audit.preview_comments, audit_sql.COMMENT_PREVIEW),
    (audit.reconcile_video_counts, audit_sql.VIDEO_COUNT_DIFFERENCES),
    (audit.reconcile_comment_counts, audit_sql.COMMENT_COVERAGE),
    (audit.orphan_comments, audit_sql.ORPHAN_COMMENTS),
    (audit.duration_audit, audit_sql.DURATION_PROBLEMS),
    (audit.video_changes_between_runs, audit_sql.VIDEO_CHANGES),
    (engagement.join_video_comments, engagement_sql.VIDEOS_WITH_COMMENTS),
    (engagement.videos_without_comments, engagement_sql.VIDEOS_WITHOUT_COMMENTS),
    (engagement.top_videos_overview, engagement_sql.TOP_VIDEOS),
    (engagement.top_videos_per_channel, engagement_sql.TOP_VIDEOS_PER_CHANNEL),
    (engagement.hit_video_comments, engagement_sql.HIT_VIDEO_COMMENTS),
    (engagement.summary_by_title, engagement_sql.TITLE_SUMMARIES),
    (engagement.top_titles, engagement_sql.TOP_TITLES),
    (engagement.video_length_classes, engagement_sql.LENGTH_CLASSES),
    (engagement.comment_distribution, engagement_sql.COMMENT_DISTRIBUTION),
    (engagement.monthly_comment_activity, engagement_sql.MONTHLY_ACTIVITY),
    (engagement.describe_video_metrics, engagement_sql.METRIC_SUMMARIES),
    (engagement.metric_histograms, engagement_sql.METRIC_HISTOGRAMS),
    (engagement.metric_pair_density, engagement_sql.METRIC_PAIR_CELLS),
    (engagement.log_metric_correlations, engagement_sql.LOG_METRIC_CORRELATIONS),
    (engagement.engagement_report, engagement_sql.RUN_HEADLINES),
    (text.clean_text_strict, text_sql.STRICTLY_CLEANED),
    (text.clean_text_light, text_sql.LIGHTLY_CLEANED),
    (text.cleaning_loss, text_sql.CLEANING_LOSS),
    (text.extract_nouns, text_sql.COMMENT_NOUNS),
    (text.noun_frequency, text_sql.NOUN_FREQUENCIES),
    (text.trending_nouns, text_sql.TRENDING_NOUNS),
    (text.comment_word_report, text_sql.MOST_FREQUENT_WORDS),
    (text.term_weights, text_sql.WORD_WEIGHTS),
    (text.chunk_fixed, text_sql.FIXED_SIZE_CHUNKS),
    (vectors.refresh_corpus_incrementally, vectors_sql.CORPUS_CHANGES),
    (vectors.wide_vector_table, vectors_sql.DOUBLE_PRECISION_VECTORS),
    (vectors.dedup_corpus_text, vectors_sql.DISTINCT_TEXTS),
    (vectors.normalize_vectors, vectors_sql.UNIT_VECTORS),
    (vectors.cosine_top_k, vectors_sql.MOST_SIMILAR_COMMENTS),
    (vectors.retrieve_similar, vectors_sql.MOST_SIMILAR_TEXTS),
    (vectors.nearest_by_distance, vectors_sql.NEAREST_COMMENTS),
    (vectors.embedding_health, vectors_sql.EMBEDDING_HEALTH),
    (vectors.similarity_spread, vectors_sql.SIMILARITY_DISTRIBUTION),
    (generation.extract_faqs, generation_sql.FAQ_ENTRIES),
    (generation.conversation_history, generation_sql.CONVERSATION_HISTORIES),
    (generation.transcript_newest_first, generation_sql.TRANSCRIPTS),
    (engagement.tag_engagement, engagement_sql.TAG_ENGAGEMENT),
    (engagement.build_video_mart, engagement_sql.VIDEO_VERSIONS),
    (generation.verify_faq_evidence, generation_sql.QUOTE_SOURCES),
    (generation.build_chat_messages, generation_sql.CHAT_MESSAGES),
]

# Queries with some columns that depend on a model or on a storage location.
PARTIAL_RESULT_CASES = [
    (ingest.ingest_run, ingest_sql.LANDED_TOTALS),
    (vectors.build_comment_corpus, vectors_sql.CORPUS_TEXTS),
    (vectors.build_warehouse_embeddings, vectors_sql.WAREHOUSE_TEXTS),
    (generation.render_prompts, generation_sql.PROMPT_CONTEXTS),
    (generation.answer_questions, generation_sql.ANSWER_EVIDENCE),
    (generation.generate_faqs, generation_sql.FAQ_EVIDENCE),
    (generation.suggest_improvements, generation_sql.SUGGESTION_EVIDENCE),
    (generation.summarize_similar_comments, generation_sql.SUMMARY_EVIDENCE),
    (generation.expand_query_with_image, generation_sql.HUMAN_TURNS),
]


def make_query_params(cases):
    return [
        pytest.param(query, statement, id=query.__name__) for query, statement in cases
    ]


@pytest.mark.parametrize(("query", "statement"), make_query_params(FULL_RESULT_CASES))
def test_result_matches_reference_sql(spark, data_dir, sql, query, statement):
    assert_same_rows(query(spark, data_dir), sql(statement))


@pytest.mark.parametrize(
    ("query", "statement"), make_query_params(PARTIAL_RESULT_CASES)
)
def test_deterministic_columns_match_reference_sql(
    spark, data_dir, sql, query, statement
):
    expected = sql(statement)
    assert_same_rows(query(spark, data_dir).select(*expected.schema.names), expected)
