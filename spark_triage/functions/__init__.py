"""Column expressions used by the operators."""

from spark_triage.functions.eventtime import parse_event_time
from spark_triage.functions.logjson import (
    MESSAGE_SCHEMA,
    message_fields,
    parse_message,
    encode_message,
    failure_reason,
    message_text,
)
from spark_triage.functions.text import (
    DEFAULT_DIM,
    DEFAULT_EMBEDDER,
    alert_key,
    batch_alert_key,
    hashed_terms,
    headline,
    rate_label,
    render,
    tokens,
)

__all__ = [
    "DEFAULT_DIM",
    "DEFAULT_EMBEDDER",
    "MESSAGE_SCHEMA",
    "alert_key",
    "batch_alert_key",
    "message_fields",
    "parse_message",
    "encode_message",
    "failure_reason",
    "hashed_terms",
    "headline",
    "message_text",
    "parse_event_time",
    "rate_label",
    "render",
    "tokens",
]
