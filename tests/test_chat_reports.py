"""Raw chat and dictionary jobs against their reference SQL, on the regular
and the odd tables."""

import pytest

from chatlens.plans import chat_reports as C
from chatlens.plans import dictionary_jobs as DJ

from .compare import assert_same, duck

CASES = [
    (C.decode_records, C.DECODE_RECORDS_SQL),
    (C.parse_messages, C.PARSED_MESSAGES_SQL),
    (C.extract_content, C.EXTRACT_CONTENT_SQL),
    (C.tokenize, C.TOKENIZE_SQL),
    (C.default_blank, C.DEFAULT_BLANK_SQL),
    (C.arrival_lag_by_channel, C.ARRIVAL_LAG_BY_CHANNEL_SQL),
    (C.quarantine_malformed_records, C.QUARANTINE_MALFORMED_RECORDS_SQL),
    (C.emote_filter, C.EMOTE_FILTER_SQL),
    (C.matched_emotes, C.MATCHED_EMOTES_SQL),
    (C.emote_filter_rate_by_channel, C.EMOTE_FILTER_RATE_BY_CHANNEL_SQL),
    (C.emote_usage_counts, C.EMOTE_USAGE_COUNTS_SQL),
    (C.model_call_estimate, C.MODEL_CALL_ESTIMATE_SQL),
    (C.drop_emote_messages_per_channel, C.DROP_EMOTE_MESSAGES_PER_CHANNEL_SQL),
    (C.filter_by_built_dictionary, C.FILTER_BY_BUILT_DICTIONARY_SQL),
    (DJ.resolve_channels, DJ.RESOLVE_CHANNELS_SQL),
    (DJ.global_emotes, DJ.GLOBAL_EMOTES_SQL),
    (DJ.channel_emotes, DJ.CHANNEL_EMOTES_SQL),
    (DJ.third_party_emotes, DJ.THIRD_PARTY_EMOTES_SQL),
    (DJ.build_emote_dictionary, DJ.BUILT_DICTIONARY_SQL),
    (DJ.flat_emote_dictionary, DJ.FLAT_EMOTE_DICTIONARY_SQL),
    (DJ.publish_dictionary, DJ.PUBLISH_DICTIONARY_SQL),
    (DJ.read_dictionary, DJ.READ_DICTIONARY_SQL),
    (DJ.latest_complete_dictionary, DJ.LATEST_COMPLETE_DICTIONARY_SQL),
    (DJ.dictionary_version_changes, DJ.DICTIONARY_VERSION_CHANGES_SQL),
]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)
