"""Generate a small dataset of edge cases that still conform to the table schemas.

All comments, authors and malformed records are synthetic. The data is skewed: one text, ID, author,
request and probability each account for about a third of their table. Timestamps fall exactly on
the jobs' time boundaries, and arrival times do not follow log order.
"""

import json
import math
import random
from datetime import date
from pathlib import Path

from tests.helpers import at, write_rows
from tonegauge.schemas import INPUT_TABLES, SCORES

SCHEMAS = {
    **INPUT_TABLES,
    "model_versions": (
        "model_version bigint, label_threshold double, log_prior_0 double, log_prior_1 double, "
        "registered_at timestamp"
    ),
    "model_terms": (
        "model_version bigint, term string, idf double, log_theta_0 double, log_theta_1 double"
    ),
    "stage_changes": "change_id bigint, model_version bigint, stage string, changed_at timestamp",
}

TOXIC_WORDS = ["stupid", "idiot", "clown", "дурак", "trash", "fool"]
NON_TOXIC_WORDS = [
    "good",
    "day",
    "work",
    "été",
    "email",
    "nice",
    "the",
    "and",
    "カタカナ",
    "m²",
    "agree",
]
NOISE_TOKENS = [
    "E-mail",
    "STUPIDITY!",
    "ÉTÉ",
    "x",
    "42",
    "٤٢",
    "😀",
    '"so"',
    "a,b",
    "back\\",
    "e\u0301te",
]
SEPARATORS = [" "] * 12 + [
    "  ",
    "\n",
    "\r\n",
    "\r",
    "\t",
    "\u00a0",
    "\u2028",
    "\x1f",
    "!! ",
    "\u200b",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "!!!",
    "NA",
    "none",
    "null",
    "\n",
    " padded ",
    '"',
    "#hash",
    "\\",
]
HOT_KEY_TEXT = "stupid stupid clown zzspam"


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all eleven tables, keyed by table name."""
    rng = random.Random(seed)
    events = _generate_events(rng, 420)
    return {
        "raw_comments": _add_duplicates(
            rng, [_generate_rating(rng, i // 2) for i in range(480)]
        ),
        "csv_records": _generate_csv_records(rng),
        "comment_events": events,
        "topic_records": [
            (e[0], e[5], _generate_payload(rng, e)) for e in _generate_events(rng, 240)
        ],
        "api_requests": _generate_requests(rng, events),
        "run_scores": _generate_run_scores(rng),
        "training_runs": [
            (run, run // 3, 2 - run % 2, run / 10, at(run)) for run in range(1, 10)
        ],
        **_registry(rng),
        "review_records": _generate_review_records(rng),
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet, leaving those missing from ``tables`` empty."""
    for name, schema in SCHEMAS.items():
        write_rows(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(output_dir)


def format_csv_row(fields) -> str:
    """Format fields as a CSV record with minimal quoting."""

    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        )

    return ",".join(map(format_field, fields))


def _text(rng: random.Random, is_toxic: bool) -> str | None:
    draw = rng.random()
    if draw < 0.3:
        return HOT_KEY_TEXT
    if draw < 0.38:
        return rng.choice(EDGE_CASE_TEXTS)
    rare_words = ["".join(rng.choices("abc", k=3))]
    words = rng.choices(
        TOXIC_WORDS * (4 if is_toxic else 0)
        + NON_TOXIC_WORDS
        + NOISE_TOKENS
        + rare_words * 3,
        k=rng.randint(1, 9),
    )
    return "".join(word + rng.choice(SEPARATORS) for word in words[1:]) + words[0]


def _generate_rating(rng: random.Random, row_id: int) -> tuple:
    toxicity = rng.choice([0.0, 0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7, 1.0, 1.5])
    scores = [toxicity, 0.0, *(rng.choice([0.0, 0.25, toxicity]) for _ in range(5))]
    for _ in range(rng.choice([0] * 8 + [1, 2])):
        scores[rng.randrange(7)] = rng.choice([None, math.nan, -0.01])
    return (
        row_id,
        _text(rng, rng.random() < toxicity + 0.1),
        *scores,
        rng.choice([None, 4, 10]),
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rng.sample(rows + rows[::9], len(rows) + len(rows[::9]))


def _generate_csv_records(rng: random.Random) -> list[tuple]:
    records = []
    for record_id in range(200):
        day = rng.choice([3, 3, 4, 5, 6])
        fields = list(_generate_rating(rng, record_id))
        if day in (4, 5) and fields[1] in (None, "", "NA", "null"):
            fields[1] = "good day"
        if rng.random() < 0.15:
            fields[rng.randrange(2, 9)] = rng.choice(
                ["#N/A", "pending", "2.5e-1", "1E0", "<NA>"]
            )
        n_fields = rng.randint(1, 9) if rng.random() < 0.05 else 10
        records.append(
            (record_id, date(2025, 2, day), format_csv_row(fields[:n_fields]))
        )
    invalid_batch = ["", "#N/A,marker as id,-1", "7,all invalid,-1,0,0,0,0,0,0,4"]
    return records + [
        (900 + i, date(2025, 2, 7), text) for i, text in enumerate(invalid_batch)
    ]


def _generate_review_records(rng: random.Random) -> list[tuple]:
    base_columns = ["row_id", "comment_text", *SCORES, "annotator_count"]
    header_variants = [
        base_columns,
        base_columns[-2:0:-1],
        ["queue", *base_columns],
        [*base_columns[1:], "note", "unheard_of"],
    ]
    records = []
    for record_id in range(80):
        day = rng.choice([3, 4, 5])
        values = dict(zip(base_columns, _generate_rating(rng, record_id)))
        header = rng.choice(header_variants[: day - 1])
        fields = [values.get(name, _text(rng, False)) for name in header][
            : rng.randint(2, 30)
        ]
        records.append(
            (record_id, date(2025, 2, day), ",".join(header), format_csv_row(fields))
        )
    return records


def _generate_events(rng: random.Random, n_events: int) -> list[tuple]:
    events, elapsed_seconds = [], 0.0
    for index in range(n_events):
        elapsed_seconds += rng.choice([0, 0, 0, 1, 5, 5, 10, 10, 900, 1800, 1801, 4000])
        arrived_at = at(elapsed_seconds + rng.choice([0, 0, 0, 0.001, 5, -10, 10]))
        if events and rng.random() < 0.15:
            event_fields = rng.choice(events)[1:5]
        else:
            event_id = rng.choice(
                ["5000"] * 6 + [None, "", "5001"] + [f"{index:08x}"] * 9
            )
            user_id = rng.choice(
                ["u_relay"] * 5 + [None, "", *(f"u_{i}" for i in range(8))]
            )
            lag = rng.choice([0] * 8 + [5, 5.001, -3, 1800, 90_000])
            ts = None if rng.random() < 0.04 else at(elapsed_seconds - lag)
            event_fields = event_id, user_id, _text(rng, rng.random() < 0.4), ts
        events.append((index * 7 - 20, *event_fields, arrived_at))
    return events


def _generate_payload(rng: random.Random, event: tuple) -> str | None:
    _, event_id, user_id, message, ts, _ = event
    formatted_ts = ts and ts.strftime("%Y-%m-%d %H:%M:%S") + rng.choice(
        ["", "", ".250"]
    )
    numeric_id = int(event_id) if event_id in ("5000", "5001") else event_id
    event_id = rng.choice([event_id, numeric_id])
    payload = {
        "ts": formatted_ts,
        "id": event_id,
        "user_id": user_id,
        "message": message,
    }
    if rng.random() < 0.15:
        name, value = rng.choice(
            [
                ("ts", "2025-02-30 10:00:00"),
                ("ts", "2025-02-03T10:00:00Z"),
                ("ts", "2025-02-03 24:00:00"),
                ("ts", 1738540800),
                ("client", {"id": "app"}),
                ("message", {"text": [1, True]}),
                ("user_id", 17),
            ]
        )
        payload[name] = value
    if rng.random() < 0.08:
        del payload[rng.choice(list(payload))]
    text = json.dumps(payload, ensure_ascii=rng.random() < 0.5)
    malformed = [
        None,
        "",
        "ping",
        "null",
        "{}",
        f"[{text}]",
        text[:-1],
        text + text,
        text + " x",
    ]
    return (
        rng.choice(malformed)
        if rng.random() < 0.12
        else rng.choice([text, text, f" {text}\n"])
    )


def _generate_requests(rng: random.Random, events: list[tuple]) -> list[tuple]:
    requests = []
    for request_id in range(200):
        _, event_id, _, message, _, arrived_at = rng.choice(events)
        lead_time = at(
            rng.choice([0, 0, 0.001, 1, 5, 10, 10.001, 30, -0.001, -5000])
        ) - at(0)
        timeout = rng.choice([None, None, 10, 1, 5, 30, 0, -1, 2**31 - 1])
        latency = rng.choice(
            [None, 0, 5, 6, 75, 999, 1000, 10_000, 10_001, rng.randrange(3000)]
        )
        comment_id = "never-sent" if rng.random() < 0.05 else event_id
        received_at = arrived_at - lead_time
        requests.append(
            (
                request_id,
                comment_id,
                "u_1",
                message or "",
                timeout,
                received_at,
                latency,
            )
        )
    hot_key_requests = [(1_000 + i, *requests[1][1:]) for i in range(100)]
    return _add_duplicates(rng, requests + hot_key_requests + requests[:1] * 150)


def _generate_run_scores(rng: random.Random) -> list[tuple]:
    rows = []
    for row_id in range(900):
        run_id = rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8])
        label = {5: 0, 6: 1}.get(run_id, int(rng.random() < 0.35))
        split = {7: "test", 8: "validation"}.get(
            run_id, rng.choice(["validation", "test"])
        )
        gaussian_score = min(1.0, max(0.0, rng.gauss(0.35 + 0.25 * label, 0.2)))
        probability = rng.choice(
            [0.5] * 4 + [None, 0.0, 1.0, 1e-300] + [gaussian_score] * 6
        )
        if run_id == 2 and probability:
            probability = 0.25 + round(probability, 1) * 1e-12
        rows.append((row_id, run_id, split, label, probability))
    return rows


def _registry(rng: random.Random) -> dict[str, list[tuple]]:
    versions = [
        (v, 0.5, math.log(1 - v / 10), math.log(v / 10), at(-v)) for v in range(1, 6)
    ]
    terms = [
        (
            version,
            term,
            rng.uniform(1, 4),
            -rng.uniform(2, 3) - 2 * (term in TOXIC_WORDS),
            -rng.uniform(2, 3),
        )
        for version in range(1, 5)
        for term in TOXIC_WORDS + NON_TOXIC_WORDS + ["unused"]
        if term in HOT_KEY_TEXT or rng.random() < 0.8
    ]
    transitions = [
        (1, "Production", 1800),
        (2, "Production", 60_000),
        (2, "Archived", 90_000),
        (1, "Archived", 120_000),
        (5, "Production", 150_000),
        (3, "Staging", 200_000),
        (3, "Production", 170_000),
        (5, "Archived", 180_000),
        (4, "Production", 220_000),
        (4, "Staging", 220_000),
        (1, "Production", 230_000),
    ]
    changes = [
        (i, version, stage, at(seconds))
        for i, (version, stage, seconds) in enumerate(transitions)
    ]
    return {
        "model_versions": versions,
        "model_terms": terms,
        "stage_changes": changes[::-1],
    }
