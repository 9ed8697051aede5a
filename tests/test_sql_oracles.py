"""Every job with a SQL statement of its result is compared with DuckDB running that
statement over the same raw tables, at sf0.01 and on the small table copy with
nulls, repeats and duplicate keys."""

from __future__ import annotations

import pytest

from fjord.plans import classification, clustering, clustering_sql, graph, graph_sql, reviews, reviews_sql
from tests.compare import assert_same, duck

CASES = {
    "read_reviews": (reviews.read_reviews, reviews_sql.READ_REVIEWS_SQL),
    "stratified_sample": (reviews.stratified_sample, reviews_sql.STRATIFIED_SAMPLE_SQL),
    "career_sample_counts": (reviews.career_sample_counts, reviews_sql.CAREER_SAMPLE_COUNTS_SQL),
    "valid_range_stats": (reviews.valid_range_stats, reviews_sql.VALID_RANGE_STATS_SQL),
    "group_mean_income": (reviews.group_mean_income, reviews_sql.GROUP_MEAN_INCOME_SQL),
    "career_rating_stats": (reviews.career_rating_stats, reviews_sql.CAREER_RATING_STATS_SQL),
    "clean_reviews": (reviews.clean_reviews, reviews_sql.CLEAN_REVIEWS_SQL),
    "clean_all_reviews": (reviews.clean_all_reviews, reviews_sql.CLEAN_ALL_REVIEWS_SQL),
    "clean_reviews_per_career": (reviews.clean_reviews_per_career, reviews_sql.CLEAN_REVIEWS_PER_CAREER_SQL),
    "dedupe_review_records": (reviews.dedupe_review_records, reviews_sql.DEDUPE_REVIEW_RECORDS_SQL),
    "quarantine_review_records": (reviews.quarantine_review_records, reviews_sql.QUARANTINE_REVIEW_RECORDS_SQL),
    "review_field_audit": (reviews.review_field_audit, reviews_sql.REVIEW_FIELD_AUDIT_SQL),
    "review_history": (reviews.review_history, reviews_sql.REVIEW_HISTORY_SQL),
    "review_monthly_stats": (reviews.review_monthly_stats, reviews_sql.REVIEW_MONTHLY_STATS_SQL),
    "reviewer_profiles": (reviews.reviewer_profiles, reviews_sql.REVIEWER_PROFILES_SQL),
    "estimate_missing_ratings": (reviews.estimate_missing_ratings, reviews_sql.ESTIMATE_MISSING_RATINGS_SQL),
    "read_points": (clustering.read_points, clustering_sql.READ_POINTS_SQL),
    "read_labeled_points": (clustering.read_labeled_points, clustering_sql.READ_LABELED_POINTS_SQL),
    "point_line_audit": (clustering.point_line_audit, clustering_sql.POINT_LINE_AUDIT_SQL),
    "kmeans_assign": (clustering.kmeans_assign, clustering_sql.KMEANS_ASSIGN_SQL),
    "bayes_fit": (classification.bayes_fit, clustering_sql.BAYES_FIT_SQL),
    "read_feature_dictionary": (graph.read_feature_dictionary, graph_sql.READ_FEATURE_DICTIONARY_SQL),
    "read_node_flags": (graph.read_node_flags, graph_sql.READ_NODE_FLAGS_SQL),
    "read_circles": (graph.read_circles, graph_sql.READ_CIRCLES_SQL),
    "audit_feature_width": (graph.audit_feature_width, graph_sql.AUDIT_FEATURE_WIDTH_SQL),
    "audit_edge_symmetry": (graph.audit_edge_symmetry, graph_sql.AUDIT_EDGE_SYMMETRY_SQL),
    "add_ego_edges": (graph.add_ego_edges, graph_sql.ADD_EGO_EDGES_SQL),
    "build_friendships": (graph.build_friendships, graph_sql.BUILD_FRIENDSHIPS_SQL),
    "explode_memberships": (graph.explode_memberships, graph_sql.EXPLODE_MEMBERSHIPS_SQL),
    "collect_circles": (graph.collect_circles, graph_sql.COLLECT_CIRCLES_SQL),
    "friend_counts": (graph.friend_counts, graph_sql.FRIEND_COUNTS_SQL),
    "circle_sizes": (graph.circle_sizes, graph_sql.CIRCLE_SIZES_SQL),
    "suggest_friends": (graph.suggest_friends, graph_sql.SUGGEST_FRIENDS_SQL),
    "friend_similarity": (graph.friend_similarity, graph_sql.FRIEND_SIMILARITY_SQL),
    "circle_traits": (graph.circle_traits, graph_sql.CIRCLE_TRAITS_SQL),
    "ego_network_summary": (graph.ego_network_summary, graph_sql.EGO_NETWORK_SUMMARY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    got = [tuple(r) for r in job(spark, data_dir).collect()]
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same(got, expected)
