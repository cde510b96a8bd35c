"""Text expressions: the default embedder, alert keys, labels and prompts."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_EMBEDDER = "hashed-terms-64"
DEFAULT_DIM = 64

# Tokens are maximal runs of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def hashed_terms(text: Column, dim: int = DEFAULT_DIM) -> Column:
    """The default embedding: token counts in ``dim`` MD5 buckets.

    Each token adds 1 to element (first 8 hex digits of the MD5 of its UTF-8
    bytes, read unsigned) mod ``dim``.  Whole-number counts keep dot products
    exact.  A text without tokens gives zeros; a null text gives null.

    The bucket ids are folded into the counts in a single ``aggregate`` pass,
    so the tokens are hashed once per text (a counting lambda per bucket
    would re-evaluate the tokenisation for every bucket).
    """
    buckets = F.transform(
        tokens(text),
        lambda t: F.pmod(F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("long"), F.lit(dim)).cast("int"),
    )
    counts = F.aggregate(
        buckets,
        F.array_repeat(F.lit(0), dim),
        lambda acc, b: F.transform(acc, lambda x, i: x + F.when(i == b, 1).otherwise(0)),
    )
    return F.when(text.isNotNull(), F.transform(counts, lambda x: x.cast("float")))


def alert_key(prefix: str, window_start: Column) -> Column:
    """Repeatable alert id: lower-case hex SHA-256 of ``prefix`` followed by
    the window start as ``YYYY-MM-DD HH:MM:SS`` (UTC session)."""
    return F.sha2(F.concat(F.lit(prefix), F.date_format(window_start, "yyyy-MM-dd HH:mm:ss")), 256)


def batch_alert_key(prefix: str, batch_id: Column) -> Column:
    """Alert id of a micro-batch alert: SHA-256 of ``prefix`` and the batch id."""
    return F.sha2(F.concat(F.lit(prefix), batch_id.cast("string")), 256)


def headline(alert_time: Column) -> Column:
    """``Anomaly @ YYYY-MM-DD HH:MM:SS``; the fraction is dropped, not rounded."""
    return F.concat(F.lit("Anomaly @ "), F.date_format(alert_time, "yyyy-MM-dd HH:mm:ss"))


def rate_label(error_count: Column, total_count: Column) -> Column:
    """Error rate as a two-decimal percentage, rounded half up exactly from
    the two counts (9 of 32 gives ``28.13%``); null without a usable count."""
    e = error_count.cast("decimal(20,0)")
    t = total_count.cast("decimal(20,0)")
    bp = F.floor((e * 20000 + t) / (t * 2)).cast("long")
    label = F.concat(
        (bp / 100).cast("long").cast("string"), F.lit("."), F.lpad(F.pmod(bp, F.lit(100)).cast("string"), 2, "0"), F.lit("%")
    )
    return F.when(e.isNotNull() & t.isNotNull() & (t > 0), label)


_SLOT = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")


def render(template: str, slots: dict[str, Column]) -> Column:
    """Fill every ``{name}`` slot of ``template`` in one pass.

    The template is split once into literal text and slots, so braces,
    ``%s`` or slot names inside the values stay literal.  A null value is
    the empty string.
    """
    parts: list[Column] = []
    pos = 0
    for m in _SLOT.finditer(template):
        name = m.group(1)
        if name not in slots:
            continue
        if m.start() > pos:
            parts.append(F.lit(template[pos : m.start()]))
        parts.append(F.coalesce(slots[name].cast("string"), F.lit("")))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")
