"""Atomic commits for Parquet tables."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from locusflow.runtime.filesystem import FileSystem


class Manifest:
    """A versioned JSON file listing the data folders that make up a table.

    A writer writes to a new folder and then publishes the next manifest version. Readers use the
    latest version, so folders orphaned by an interrupted job are never read. A table supports one
    writer at a time; a concurrent writer fails if its manifest version already exists.
    """

    def __init__(self, spark: SparkSession, table_path: str):
        self._table_path = table_path.rstrip("/")
        self._folder = f"{self._table_path}/_manifests"
        self._files = FileSystem(spark, table_path)

    def load(self) -> dict[str, Any]:
        """Load the latest state and its ``version``, or only version 0 if there is no table."""
        names = [
            name for name in self._files.names(self._folder) if name.endswith(".json")
        ]
        if not names:
            return {"version": 0}
        return json.loads(self._files.read_text(f"{self._folder}/{names[-1]}"))

    def publish(self, base_state: dict[str, Any], **changes: Any) -> None:
        """Apply ``changes`` to a state returned by ``load`` and commit it as the next version."""
        state = {**base_state, **changes, "version": base_state["version"] + 1}
        self._files.publish_text(
            f"{self._folder}/{state['version']:010d}.json", json.dumps(state)
        )

    @staticmethod
    def new_folder(prefix: str = "data") -> str:
        """Generate a unique data folder name."""
        return f"{prefix}-{uuid.uuid4().hex}"

    def path_of(self, folder: str) -> str:
        """Return the full path of a data folder."""
        return f"{self._table_path}/{folder}"
