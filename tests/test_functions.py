"""Check column expressions against pure-Python reference implementations."""

import json
import re
import string
from bisect import bisect_right
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, at, create_df, collect_sorted_rows
from tonegauge.functions import cleaning, events, text, times
from tonegauge.functions.binning import search_sorted
from tonegauge.operators.events import accepted_events, decode_records
from tonegauge.operators.tfidf import tokenize_documents, term_counts
from tonegauge.schemas import TOPIC_RECORDS

EDGE_CASE_CHARS = "ÉéßİıΣςǅДдЖ²½٤７Ⅷⓐ\u0301\u200b  \u3000\x1c\x1f\x85\x00¿’—カ𝐀😀"
texts = st.lists(
    st.text(string.printable + EDGE_CASE_CHARS * 2, max_size=25),
    min_size=30,
    max_size=60,
)
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def create_indexed_df(spark, values):
    return create_df(spark, enumerate(values), "i int, t string")


def reference_clean_text(value):
    retained_chars = (
        c for c in value.lower() if c not in string.punctuation and not c.isdecimal()
    )
    return " ".join("".join(retained_chars).split())


@few_examples
@given(values=texts)
def test_features_match_python(spark, values):
    values += ["", "STUPIDITY", "stu-pid"]
    result_df = create_indexed_df(spark, values).select(
        "i",
        text.comment_id("t"),
        *text.gold_feature_columns("t"),
        text.uppercase_ratio_unicode("t"),
        text.toxic_word_count("t"),
    )
    expected = [
        (
            i,
            sha256(value.encode()).hexdigest(),
            len(value),
            len(value.split(" ")),
            sum(c in string.ascii_uppercase for c in value) / (len(value) or 1),
            value.count("!"),
            sum(map(str.isupper, value)) / (len(value) or 1),
            value.lower().find("stupid") >= 0,
        )
        for i, value in enumerate(values)
    ]
    assert_rows_equal(result_df, expected)


@few_examples
@given(values=texts)
def test_cleaning_matches_python_and_is_idempotent(spark, values):
    cleaned_col = cleaning.clean_text("t")
    result_df = create_indexed_df(spark, values).select(
        "i",
        cleaned_col,
        cleaning.clean_text(cleaned_col),
        cleaning.terms("t") == cleaning.tokenize(cleaned_col),
    )
    assert_rows_equal(
        result_df,
        [(i, *[reference_clean_text(v)] * 2, True) for i, v in enumerate(values)],
    )


@few_examples
@given(values=texts)
def test_term_counts_match_python(spark, values):
    values += ["", "a b", "bb aa bb BB aa cc", "word other " * 5_000]
    counts_df = term_counts(
        tokenize_documents(create_indexed_df(spark, [*values, None]), "t", "i")
    )
    expected = [
        (i, term, n)
        for i, value in enumerate(values)
        for term, n in Counter(
            re.findall(r"\w\w+", reference_clean_text(value))
        ).items()
    ]
    assert_rows_equal(counts_df, expected)


def test_null_text_returns_null(spark):
    result_df = create_indexed_df(spark, [None]).select(
        text.comment_id("t"),
        *text.gold_feature_columns("t"),
        text.uppercase_ratio_unicode("t"),
        text.toxic_word_count("t"),
        cleaning.clean_text("t"),
    )
    assert collect_sorted_rows(result_df) == [(None,) * 8]


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 100])
def test_search_sorted_matches_bisect_right(spark, size):
    bounds = [i * 2.0 for i in range(size)]
    result_df = spark.range(-1, 202).select("id", search_sorted(bounds, F.col("id")))
    assert_rows_equal(
        result_df, [(value, bisect_right(bounds, value)) for value in range(-1, 202)]
    )


def test_time_functions_use_utc_regardless_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    # The first timestamp's UTC clock time falls in New York's DST gap; the second predates the epoch.
    timestamps = [at(34 * 86_400 + 9_000.9), at(-1_738_540_800.5)]
    result_df = create_df(spark, [(ts,) for ts in timestamps], "t timestamp").select(
        events.format_event_time("t"),
        times.utc_date("t").cast("string"),
        F.unix_seconds(times.interval_start("t", 15)),
    )
    assert collect_sorted_rows(result_df) == [
        ("1969-12-31 23:59:59", "1969-12-31", -15),
        ("2025-03-09 02:30:00", "2025-03-09", 1_741_487_400),
    ]


@few_examples
@given(values=texts)
def test_event_encoding_round_trips(spark, values):
    payload = events.encode_event(
        F.col("i").cast("string"), F.col("t"), F.col("t"), F.lit(at(1.7))
    )
    records_df = create_indexed_df(spark, values).select(payload.alias("payload"))
    for raw_payload, event_id, user_id, message, ts, reason in collect_sorted_rows(
        decode_records(records_df)
    ):
        assert (user_id, message, ts, reason) == (values[int(event_id)],) * 2 + (
            at(1),
            None,
        )
        assert (
            json.loads(raw_payload)["message"] == message
            and len(raw_payload.splitlines()) == 1
        )


# Synthetic test payloads: a valid baseline and deliberately corrupted variants.
VALID_PAYLOAD = '{"id": 200, "message": "", "ts": "2025-02-03 00:00:01.500"}'
PAYLOADS = [
    (VALID_PAYLOAD, None),
    (f"\n {VALID_PAYLOAD} ", None),
    (VALID_PAYLOAD + "]", "malformed"),
    (VALID_PAYLOAD + ',{"id": "1"}]', "malformed"),
    (VALID_PAYLOAD + "," + VALID_PAYLOAD, "malformed"),
    (VALID_PAYLOAD.replace('"', "'"), "malformed"),
    (VALID_PAYLOAD.replace("}", ",}"), "malformed"),
    (VALID_PAYLOAD.replace("200", "NaN"), "malformed"),
    (VALID_PAYLOAD.replace('""', '"line\nbreak"'), "malformed"),
    (VALID_PAYLOAD.replace('""', r'"\q"'), "malformed"),
    (f"[{VALID_PAYLOAD}]", "malformed"),
    ('"text"', "malformed"),
    ('""', "malformed"),
    ("7", "malformed"),
    ("{}", "no_id"),
    (VALID_PAYLOAD.replace('"id"', '"ID"'), "no_id"),
    (VALID_PAYLOAD.replace('""', "null"), "no_message"),
    (VALID_PAYLOAD.replace(".500", ".5"), "bad_ts"),
    (VALID_PAYLOAD.replace(".500", r"\n"), "bad_ts"),
    (VALID_PAYLOAD.replace("00:01.500", "00:60"), "bad_ts"),
    (VALID_PAYLOAD.replace("02-03", "02-29"), "bad_ts"),
    (VALID_PAYLOAD.replace("2025", "0000"), "bad_ts"),
    *((VALID_PAYLOAD[:length], "malformed") for length in range(len(VALID_PAYLOAD))),
]


def test_event_payload_must_be_single_valid_json_object(spark):
    records_df = create_df(
        spark,
        [(i, at(0), payload) for i, (payload, _) in enumerate(PAYLOADS)],
        TOPIC_RECORDS,
    )
    decoded_df = decode_records(records_df)
    assert_rows_equal(decoded_df.select("payload", "reason"), PAYLOADS)
    assert_rows_equal(
        accepted_events(decoded_df),
        [(i, "200", None, "", at(1.5), at(0)) for i in (0, 1)],
    )


def test_request_ids_are_deterministic_and_can_be_truncated(spark):
    ids_df = spark.range(3).select(
        events.request_id("id"), events.request_id("id", length=8)
    )
    digests = [sha256(f"request:{i}".encode()).hexdigest() for i in range(3)]
    assert_rows_equal(ids_df, [(digest, digest[:8]) for digest in digests])
