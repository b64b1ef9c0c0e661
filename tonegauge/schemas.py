"""Column names and DDL schemas for the input tables."""

# Toxicity subtypes that annotators score in addition to overall toxicity.
SUBTYPES = (
    "severe_toxicity",
    "obscene",
    "sexual_explicit",
    "identity_attack",
    "insult",
    "threat",
)
SCORES = ("toxicity", *SUBTYPES)

SCORE_FIELDS = ", ".join(f"{name} double" for name in SCORES)

RAW_COMMENTS = (
    f"row_id bigint, comment_text string, {SCORE_FIELDS}, annotator_count bigint"
)
CSV_RECORDS = "record_no bigint, load_date date, csv_text string"
REVIEW_RECORDS = "review_no bigint, load_date date, csv_header string, csv_text string"
EVENTS = "seq bigint, id string, user_id string, message string, ts timestamp"
COMMENT_EVENTS = f"{EVENTS}, arrived_at timestamp"
TOPIC_RECORDS = "seq bigint, arrived_at timestamp, payload string"
API_REQUESTS = (
    "request_id bigint, comment_id string, user_id string, message string, max_wait int, "
    "received_at timestamp, latency_ms bigint"
)
RUN_SCORES = "score_id bigint, run_id bigint, split_name string, true_label int, probability double"
TRAINING_RUNS = "run_id bigint, sweep_id bigint, sweep_pos int, label_threshold double, started_at timestamp"

INPUT_TABLES = {
    "raw_comments": RAW_COMMENTS,
    "csv_records": CSV_RECORDS,
    "review_records": REVIEW_RECORDS,
    "comment_events": COMMENT_EVENTS,
    "topic_records": TOPIC_RECORDS,
    "api_requests": API_REQUESTS,
    "run_scores": RUN_SCORES,
    "training_runs": TRAINING_RUNS,
}
