"""Landed record files for stream tests: one file per micro-batch."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc

SCHEMA = pa.schema(
    [
        ("topic", pa.string()),
        ("kafka_partition", pa.int32()),
        ("kafka_offset", pa.int64()),
        ("kafka_time", pa.timestamp("us", tz="UTC")),
        ("msg_key", pa.binary()),
        ("msg_value", pa.binary()),
    ]
)


def message(ts: str | None, status: int | None = 200, error: str | None = None) -> bytes:
    return json.dumps(
        {"timestamp": ts, "user_id": "u-1", "event_type": "view_item", "status_code": status, "error_message": error}
    ).encode("utf-8")


def write_batches(folder: str, batches: list[list[tuple]], start: dt.datetime, step_seconds: int = 30) -> list[dict]:
    """Write one Parquet file per batch; rows are (msg_value bytes) or
    (msg_value, arrival offset in seconds within the batch).  Files get
    rising modification times so a file stream reads them in order.
    Returns every record as a dict (for the batch model)."""
    os.makedirs(folder, exist_ok=True)
    records, offset = [], 0
    for b, rows in enumerate(batches):
        arrivals = start + dt.timedelta(seconds=step_seconds * b)
        cols = {n: [] for n in SCHEMA.names}
        for r in rows:
            value, within = (r, 1) if isinstance(r, (bytes, type(None))) else r
            rec = {
                "topic": "storefront.logs",
                "kafka_partition": 0,
                "kafka_offset": offset,
                "kafka_time": arrivals + dt.timedelta(seconds=within),
                "msg_key": None,
                "msg_value": value,
            }
            offset += 1
            records.append(rec)
            for n in SCHEMA.names:
                cols[n].append(rec[n])
        path = os.path.join(folder, f"batch-{b:05d}.parquet")
        pq.write_table(pa.table(cols, schema=SCHEMA), path)
        stamp = 1_700_000_000 + b * 10
        os.utime(path, (stamp, stamp))
    return records
