"""The wire format of comment events and the record format of the online store."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STORE_KEY_PREFIX = "comment:"

# Event times are formatted as 'yyyy-MM-dd HH:mm:ss' in UTC, optionally with '.SSS'.
_EVENT_TIME = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?\z"
_EVENT_ARRAY_SCHEMA = (
    "array<struct<id: string, user_id: string, message: string, ts: string>>"
)
# JSON allows these unescaped, but line-based readers would split an event on them.
_UNICODE_LINE_BREAKS = "\u0085\u2028\u2029"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def format_event_time(timestamp: Column | str) -> Column:
    """Format a timestamp as a UTC event time string, truncated to whole seconds."""
    epoch = F.expr("timestamp_ntz '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def parse_event_time(text: Column) -> Column:
    """Parse an event time string to a timestamp; return null for an invalid format or date."""
    return F.when(
        text.rlike(_EVENT_TIME), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def encode_event(
    event_id: Column, user_id: Column, message: Column, sent_at: Column
) -> Column:
    """Serialize an event as a single line of JSON."""
    event = F.struct(
        event_id.alias("id"),
        user_id.alias("user_id"),
        message.alias("message"),
        format_event_time(sent_at).alias("ts"),
    )
    line = F.to_json(event)
    for char in _UNICODE_LINE_BREAKS:
        line = F.replace(line, F.lit(char), F.lit(f"\\u{ord(char):04x}"))
    return line


def decode_event(payload: Column | str) -> Column:
    """Parse an event into four string fields; null unless ``payload`` is exactly one JSON object.

    ``from_json`` stops reading after the first value. To detect trailing content, the payload is
    parsed as the first element of an array whose second must be a sentinel with the payload's hash.
    """
    sentinel = F.xxhash64(payload).cast("string")
    wrapped = F.concat(F.lit("["), payload, F.lit(',{"id":"'), sentinel, F.lit('"}]'))

    def extract_event(items: Column) -> Column:
        return F.when(F.get(items, 1)["id"] == sentinel, F.get(items, 0))

    return F.get(
        F.transform(
            F.array(F.from_json(wrapped, _EVENT_ARRAY_SCHEMA, _STRICT_JSON)),
            extract_event,
        ),
        0,
    )


def request_id(*key_cols: Column | str, length: int | None = None) -> Column:
    """Generate a deterministic hex ID from the key columns.

    ``length=8`` gives the short form, for which collisions become likely at about 77,000 rows.
    """
    full_hash = F.sha2(F.concat_ws(":", F.lit("request"), *key_cols), 256)
    return full_hash if length is None else F.substring(full_hash, 1, length)


def store_key(event_id: Column | str) -> Column:
    """Build the online store key for a comment."""
    return F.concat(F.lit(STORE_KEY_PREFIX), event_id).alias("store_key")


def feature_record(event_id: Column | str, fields: Sequence[str]) -> list[Column]:
    """Return ``store_key`` and a string-to-string ``fields`` map to load into a key-value store."""
    values = F.array(*(F.col(name).cast("string") for name in fields))
    return [
        store_key(event_id),
        F.map_from_arrays(F.lit(list(fields)), values).alias("fields"),
    ]
