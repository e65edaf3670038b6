"""A log of small progress records, of which only the latest is ever needed."""

import json
from contextlib import suppress
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from roadbeat.sources.folders import read_text_file, write_text_file

_NUM_SLOTS = 2


@dataclass(frozen=True)
class ProgressLog:
    """A log of full state snapshots, stored as JSON records numbered consecutively from 0.

    Writes alternate between two files, so a crash mid-write leaves the previous record intact.
    Reads and writes do not slow down as records are added, and neither runs a Spark job.
    """

    spark: SparkSession
    folder: str

    def latest(self) -> dict[str, Any] | None:
        """Return the intact record with the highest ``number``, or None if there is none."""
        records = []
        for slot in range(_NUM_SLOTS):
            with suppress(json.JSONDecodeError):
                records.append(
                    json.loads(read_text_file(self.spark, self._file(slot)) or "")
                )
        return max(records, key=lambda record: record["number"], default=None)

    def add(self, record: dict[str, Any]) -> None:
        """Write the next record. Its ``number`` must directly follow the latest."""
        write_text_file(
            self.spark, self._file(record["number"] % _NUM_SLOTS), json.dumps(record)
        )

    def _file(self, slot: int) -> str:
        return f"{self.folder}/{slot}.json"
