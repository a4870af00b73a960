"""Serialize table rows as JSON messages for downstream jobs and external systems.

The message format depends on the kind of table:

- A changelog emits every version under the table's key. A retraction is a version flagged as `withdrawn`.
- A fact table that supports retractions emits each row under a unique key and retracts it with a tombstone.
- An app log stream emits each row's `message` column, which has the structure of the source record.
- Any other fact table emits its rows without a key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.storage.folder import Folder
from tallyhouse.storage.tables import AppendTable

# Metadata columns sent alongside an app log message rather than in its payload.
HEADERS = {"msg_id": "bigint", "pos": "int", "arrived_at": "timestamp"}

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# A tombstone has no payload, so its key must include the columns a join needs to find the matching rows.
_FACT_KEY = ("origin", "order_id", "ts")


@dataclass(frozen=True)
class MessageLog:
    """Message log stored alongside `table`, with `msg_key`, `payload` and a `position` for ordering within a key."""

    table: AppendTable

    @property
    def name(self) -> str:
        return f"{self.table.name}_messages"

    @cached_property
    def log(self) -> AppendTable:
        headers = ", ".join(
            f"{name} {data_type}" for name, data_type in HEADERS.items()
        )
        return AppendTable(
            self.name,
            f"msg_key string, payload string, position array<bigint>, {headers}",
        )

    def publish(self, root: Folder, batch_id: int) -> None:
        """Append the messages for a micro-batch that has already been written to the table."""
        self.log.append(
            root, self.encode(self.table.read_batch(root, batch_id), batch_id), batch_id
        )

    def read(self, root: Folder) -> DataFrame:
        """Read the messages, excluding keys deleted by a tombstone. Deleted keys are never reused."""
        messages = self.log.read(root)
        if not self._has_tombstones:
            return messages
        return messages.join(
            messages.filter("payload IS NULL").select("msg_key"), "msg_key", "anti"
        )

    def was_streamed_to(self, root: Folder) -> bool:
        return self.log.was_streamed_to(root)

    def encode(self, df: DataFrame, batch_id: int) -> DataFrame:
        columns = self.table.columns
        key = F.lit(None).cast("string")
        payload = _to_json(columns)
        position_sql = "0"
        if self.table.key:
            # One source message can both retract a row and emit its replacement, which must sort last.
            key = _to_json(self.table.key)
            position_sql = "caused_by, int(NOT withdrawn), origin.*"
        elif self._has_tombstones:
            key = _to_json([name for name in _FACT_KEY if name in columns])
            position_sql = "int(withdrawn)"
            payload = _to_json(
                [name for name in columns if name not in ("origin", "withdrawn")]
            )
        payload = F.col("message") if "message" in columns else payload
        headers = (
            f"cast({name if name in columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in HEADERS.items()
        )
        return df.select(
            key.alias("msg_key"),
            (
                F.when(~F.col("withdrawn"), payload)
                if self._has_tombstones
                else payload
            ).alias("payload"),
            F.expr(f"array({batch_id}L, {position_sql}) AS position"),
            *map(F.expr, headers),
        )

    def decode(self, messages: DataFrame) -> DataFrame:
        """Deserialize fact or changelog messages into table rows. A tombstone becomes a retraction for its key."""
        row = F.from_json(
            F.coalesce("payload", "msg_key"),
            self.table.struct,
            _JSON_OPTIONS | {"mode": "FAILFAST"},
        )
        df = messages.select(
            row.alias("row"), "msg_key", F.isnull("payload").alias("is_tombstone")
        )
        df = df.select("row.*", "msg_key", "is_tombstone")
        if self._has_tombstones:
            origin = F.from_json("msg_key", self.table.struct)["origin"]
            df = df.withColumns({"origin": origin, "withdrawn": F.col("is_tombstone")})
        return self.table.conformed(df)

    @property
    def _has_tombstones(self) -> bool:
        return "withdrawn" in self.table.columns and not self.table.key


def _to_json(columns: Sequence[str]) -> Column:
    return F.to_json(F.struct(*columns), _JSON_OPTIONS)
