"""Test data builder that generates shop messages and writes them to Parquet in batches."""

import json
import uuid
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.messages import (
    APP_LOG,
    CHANGE_CAPTURE,
    ROUTING_RULES,
    TOPICS,
    Topic,
)

# 2025-03-01 00:00:00 in the shop's time zone.
BASE_MIDNIGHT_SECONDS = 1_740_758_400
BASE_MIDNIGHT_MS = BASE_MIDNIGHT_SECONDS * 1000
DAY_SECONDS = 86_400
DAY_MS = DAY_SECONDS * 1000

CODE_LOOKUP = {
    "1101": "card",
    "1201": "good",
    "1203": "poor",
    "1301": "broken",
    "1501": "money",
    "2401": "search",
}

_MESSAGE_COLUMN_TYPES = {
    "msg_id": pa.int64(),
    "arrived_at": pa.timestamp("ms", "UTC"),
    "msg_key": pa.string(),
    "payload": pa.string(),
}


class Message(NamedTuple):
    topic: Topic
    arrived_ms: int
    payload: str | None
    key: str | None = None


class ShopDataBuilder:
    """Build source topic data for tests.

    Time arguments are offsets from `BASE_MIDNIGHT_SECONDS`: `at` in seconds, `at_ms` in milliseconds.
    """

    def __init__(self, output_dir: Path):
        self.folder = output_dir
        self.dictionary: dict[str, str | None] = CODE_LOOKUP | {"2402": None}
        self._pending: list[Message] = []
        self._sent = 0
        self._clock_ms = 0

    def send(
        self,
        topic: Topic,
        payload: str | dict | None,
        at_ms: int = 0,
        key: str | None = None,
    ) -> None:
        """Queue a message that arrives at `at_ms` or the previous message's arrival time, whichever is later."""
        self._clock_ms = max(self._clock_ms, at_ms)
        serialized_payload = (
            json.dumps(payload) if isinstance(payload, dict) else payload
        )
        self._pending.append(
            Message(topic, BASE_MIDNIGHT_MS + self._clock_ms, serialized_payload, key)
        )

    def change(
        self, table: str, kind: str, at: int, old: dict | None = None, **data
    ) -> None:
        envelope = {
            "database": "shop",
            "table": table,
            "type": kind,
            "ts": BASE_MIDNIGHT_SECONDS + at,
            "data": data,
            "old": old,
        }
        self.send(CHANGE_CAPTURE, envelope, at * 1000)

    def insert(self, table: str, at: int = 0, **data) -> None:
        self.change(table, "insert", at, **data)

    def update(self, table: str, at: int, old: dict, **data) -> None:
        self.change(table, "update", at, old, **data)

    def record(
        self, mid: str, at_ms: int, common: dict | None = None, **fields
    ) -> None:
        self.send(
            APP_LOG,
            {
                "common": {"mid": mid, **(common or {})},
                "ts": BASE_MIDNIGHT_MS + at_ms,
                **fields,
            },
            at_ms,
        )

    def view(self, mid: str, at_ms: int, common: dict | None = None, **page) -> None:
        self.record(mid, at_ms, common, page=page)

    def rule(
        self,
        source_table: str,
        sink_table: str,
        columns: str,
        primary_key: str | None = None,
        at: int = 0,
    ) -> None:
        after_image = {
            "source_table": source_table,
            "sink_table": sink_table,
            "sink_columns": columns,
            "sink_pk": primary_key,
        }
        self.send(ROUTING_RULES, {"before": None, "after": after_image}, at * 1000)

    def remove_rule(self, source_table: str, at: int) -> None:
        self.send(
            ROUTING_RULES,
            {"before": {"source_table": source_table}, "after": None},
            at * 1000,
        )

    def land(self, messages: Sequence[Message] = (), files: int = 1) -> str:
        """Write the queued and given messages to Parquet and return the output directory.

        Message IDs start at 1 and continue across calls. Each topic's rows are distributed
        round-robin across new files, so the files' time ranges overlap.
        """
        numbered_messages = list(
            enumerate([*self._pending, *messages], start=self._sent + 1)
        )
        self._pending, self._sent = [], self._sent + len(numbered_messages)
        # A running job may read new data immediately, so write the lookup table and routing rules first.
        lookup_table = pa.table(
            {
                "dic_code": list(self.dictionary),
                "dic_name": list(self.dictionary.values()),
            }
        )
        _write_atomically(lookup_table, self.folder / "base_dic.parquet")
        for topic in dict.fromkeys([ROUTING_RULES, *TOPICS.values()]):
            rows = [
                {
                    "msg_id": msg_id,
                    "arrived_at": message.arrived_ms,
                    "msg_key": message.key,
                    "payload": message.payload,
                }
                for msg_id, message in reversed(numbered_messages)
                if message.topic == topic
            ]
            topic_dir = self.folder / f"{topic.name}.parquet"
            if rows or not topic_dir.exists():
                schema = pa.schema(
                    (name, _MESSAGE_COLUMN_TYPES[name]) for name in topic.columns
                )
                for file_index in range(files):
                    _write_atomically(
                        pa.Table.from_pylist(rows[file_index::files], schema),
                        topic_dir / f"{uuid.uuid4()}.parquet",
                    )
        return str(self.folder)


def _write_atomically(table: pa.Table, path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(table, temp_path)
    temp_path.replace(path)
