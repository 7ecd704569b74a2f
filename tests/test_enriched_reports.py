"""Enriched-topic reports against their reference SQL, on the regular and the
odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from chatlens.plans import enriched_reports as R

from .compare import assert_same, duck

CASES = [
    (R.read_enriched_records, R.READ_ENRICHED_SQL),
    (R.sentiment_over_time, R.SENTIMENT_OVER_TIME_SQL),
    (R.sentiment_over_time_by_channel, R.SENTIMENT_OVER_TIME_BY_CHANNEL_SQL),
    (R.subscriber_sentiment, R.SUBSCRIBER_SENTIMENT_SQL),
    (R.non_subscriber_sentiment, R.NON_SUBSCRIBER_SENTIMENT_SQL),
    (R.chat_activity, R.CHAT_ACTIVITY_SQL),
    (R.chat_activity_by_channel, R.CHAT_ACTIVITY_BY_CHANNEL_SQL),
    (R.emotion_share, R.EMOTION_SHARE_SQL),
    (R.emotion_share_by_channel, R.EMOTION_SHARE_BY_CHANNEL_SQL),
    (R.subscriber_share, R.SUBSCRIBER_SHARE_SQL),
    (R.subscriber_share_by_channel, R.SUBSCRIBER_SHARE_BY_CHANNEL_SQL),
    (R.distinct_chatters_by_subscriber, R.DISTINCT_CHATTERS_BY_SUBSCRIBER_SQL),
    (R.trailing_range, R.TRAILING_RANGE_SQL),
    (R.sentiment_color, R.SENTIMENT_COLOR_SQL),
    (R.recent_feed_per_channel, R.RECENT_FEED_PER_CHANNEL_SQL),
    (R.dashboard_snapshot, R.DASHBOARD_SNAPSHOT_SQL),
    (R.top_chatters_by_channel, R.TOP_CHATTERS_BY_CHANNEL_SQL),
    (R.enriched_arrival_lag_by_channel, R.ENRICHED_ARRIVAL_LAG_BY_CHANNEL_SQL),
]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)
