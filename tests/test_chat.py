"""Chat-topic jobs against their expected-result SQL on the shared tables and the odd rows."""

import os

import pytest

from eventide.plans import chat
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (chat.chat_parse_validate, chat.CHAT_PARSE_VALIDATE_SQL),
    (chat.chat_sequence_tags, chat.CHAT_SEQUENCE_TAGS_SQL),
    (chat.chat_idle_reset_counter, chat.CHAT_IDLE_RESET_COUNTER_SQL),
    (chat.watermark_lag_audit, chat.WATERMARK_LAG_AUDIT_SQL),
    (chat.chat_monotonic_windows, chat.CHAT_MONOTONIC_WINDOWS_SQL),
    (chat.chat_bounded_delay_windows, chat.CHAT_BOUNDED_DELAY_WINDOWS_SQL),
    (chat.chat_late_window_job, chat.CHAT_LATE_WINDOW_JOB_SQL),
    (chat.chat_lateness_by_hour, chat.CHAT_LATENESS_BY_HOUR_SQL),
    (chat.chat_marker_windows, chat.CHAT_MARKER_WINDOWS_SQL),
    (chat.chat_window_all_counts, chat.CHAT_WINDOW_ALL_COUNTS_SQL),
    (chat.chat_window_messages, chat.CHAT_WINDOW_MESSAGES_SQL),
    (chat.chat_arrival_windows, chat.CHAT_ARRIVAL_WINDOWS_SQL),
    (chat.chat_sessions, chat.CHAT_SESSIONS_SQL),
    (chat.chat_sessions_all, chat.CHAT_SESSIONS_ALL_SQL),
    (chat.message_length_tag, chat.MESSAGE_LENGTH_TAG_SQL),
    (chat.word_count_job, chat.WORD_COUNT_JOB_SQL),
    (chat.side_output_split, chat.SIDE_OUTPUT_SPLIT_SQL),
    (chat.observe_empty_tokens, chat.OBSERVE_EMPTY_TOKENS_SQL),
    (chat.kafka_upper_relay, chat.KAFKA_UPPER_RELAY_SQL),
    (chat.layout_by_key_write, chat.LAYOUT_BY_KEY_WRITE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_chat_job_matches_sql(spark, job, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same(job(spark, d), duck(d), sql)
