"""Each query over the stored tables equals its DuckDB statement."""

from __future__ import annotations

import pytest

from churnscope.operators import drift, engagement, events, explore, features, labels, profile, retention, sessions, similarity, split, timelines
from churnscope.streaming import silence
from tests.compare import assert_same, duck

CASES = [
    (events.clean_events_job, events.CLEAN_EVENTS_SQL),
    (events.anonymous_events_job, events.ANONYMOUS_EVENTS_SQL),
    (events.thumbs_down_events_job, events.THUMBS_DOWN_EVENTS_SQL),
    (events.cancel_flags_job, events.CANCEL_FLAGS_SQL),
    (events.time_parts_job, events.TIME_PARTS_SQL),
    (explore.song_plays_by_hour_job, explore.SONG_PLAYS_BY_HOUR_SQL),
    (explore.song_plays_by_month_job, explore.SONG_PLAYS_BY_MONTH_SQL),
    (explore.active_months_job, explore.ACTIVE_MONTHS_SQL),
    (explore.daily_cumulative_job, explore.DAILY_CUMULATIVE_SQL),
    (explore.top_artists_job, explore.TOP_ARTISTS_SQL),
    (explore.category_overview_job, explore.CATEGORY_OVERVIEW_SQL),
    (explore.value_counts_job, explore.VALUE_COUNTS_SQL),
    (explore.users_per_value_job, explore.USERS_PER_VALUE_SQL),
    (profile.table_shape_job, profile.TABLE_SHAPE_SQL),
    (profile.null_counts_job, profile.NULL_COUNTS_SQL),
    (profile.blank_counts_job, profile.BLANK_COUNTS_SQL),
    (profile.type_profile_job, profile.TYPE_PROFILE_SQL),
    (profile.numeric_summary_job, profile.NUMERIC_SUMMARY_SQL),
    (profile.profile_event_log_job, profile.PROFILE_EVENT_LOG_SQL),
    (profile.distinct_counts_job, profile.DISTINCT_COUNTS_SQL),
    (profile.pages_with_nulls_job, profile.PAGES_WITH_NULLS_SQL),
    (profile.pages_never_null_job, profile.PAGES_NEVER_NULL_SQL),
    (labels.cancel_flag_counts_job, labels.CANCEL_FLAG_COUNTS_SQL),
    (labels.remaining_cancellations_job, labels.REMAINING_CANCELLATIONS_SQL),
    (labels.user_labels_job, labels.USER_LABELS_SQL),
    (labels.class_balance_job, labels.CLASS_BALANCE_SQL),
    (labels.user_gender_job, labels.USER_GENDER_SQL),
    (labels.user_timeline_job, labels.USER_TIMELINE_SQL),
    (features.session_thumbs_up_job, features.SESSION_THUMBS_UP_SQL),
    (features.avg_adverts_job, features.AVG_ADVERTS_SQL),
    (features.downgrades_per_user_job, features.DOWNGRADES_PER_USER_SQL),
    (features.avg_artists_job, features.AVG_ARTISTS_SQL),
    (features.level_changes_job, features.LEVEL_CHANGES_SQL),
    (features.feature_matrix_job, features.FEATURE_MATRIX_SQL),
    (split.train_users_job, split.TRAIN_USERS_SQL),
    (split.test_users_job, split.TEST_USERS_SQL),
    (split.split_events_job, split.SPLIT_EVENTS_SQL),
    (split.split_summary_job, split.SPLIT_SUMMARY_SQL),
    (engagement.session_summary_job, engagement.SESSION_SUMMARY_SQL),
    (engagement.churn_by_signup_month_job, engagement.CHURN_BY_SIGNUP_MONTH_SQL),
    (engagement.level_transitions_job, engagement.LEVEL_TRANSITIONS_SQL),
    (engagement.weekly_activity_job, engagement.WEEKLY_ACTIVITY_SQL),
    (features.forward_churn_dataset_job, features.FORWARD_CHURN_DATASET_SQL),
]
TIME_CASES = [
    (sessions.inactivity_sessions_job, sessions.INACTIVITY_SESSIONS_SQL),
    (timelines.song_ratings_job, timelines.SONG_RATINGS_SQL),
    (timelines.events_before_exit_job, timelines.EVENTS_BEFORE_EXIT_SQL),
    (retention.monthly_user_movement_job, retention.MONTHLY_USER_MOVEMENT_SQL),
    (retention.churn_survival_curve_job, retention.CHURN_SURVIVAL_CURVE_SQL),
    (retention.activity_report_job, retention.ACTIVITY_REPORT_SQL),
    (drift.feature_drift_job, drift.FEATURE_DRIFT_SQL),
    (similarity.similar_artists_job, similarity.SIMILAR_ARTISTS_SQL),
    (silence.stream_silent_users_job, silence.SILENT_USERS_SQL),
]
CASES += TIME_CASES


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES[:4] + CASES[23:34] + TIME_CASES, ids=[c[0].__name__ for c in CASES[:4] + CASES[23:34] + TIME_CASES])
def test_query_matches_sql_on_odd_rows(spark, job, sql):
    """The small copy with NULLs, repeated rows and repeated keys."""
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), duck(odd), sql)
