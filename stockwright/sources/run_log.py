"""Job run log.

Each run writes one small file when it starts and one when it ends. These are written outside the
job's transaction, so failed and killed runs are recorded too.
"""

import json
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from stockwright.schemas import RUN_LOG
from stockwright.sources.filesystem import Location, NumberedFiles

STARTED = "STARTED"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"


@dataclass(frozen=True)
class RunEntry:
    run_id: int
    package_name: str
    message: str
    start_ts: str
    end_ts: str | None = None
    status: str = STARTED


class RunLog:
    def __init__(self, folder: Location):
        self._folder = folder
        self._starts = NumberedFiles(folder, "-start.json")
        self._ends = NumberedFiles(folder, "-end.json")

    def start(self, job_name: str, batch_id: str) -> RunEntry:
        """Log the start of a run under the next available run ID."""
        while True:
            entry = RunEntry(self._starts.highest() + 1, job_name, batch_id, _now())
            if self._starts[entry.run_id].try_create(json.dumps(asdict(entry))):
                return entry

    def close(self, entry: RunEntry, status: str) -> None:
        end_entry = replace(entry, end_ts=_now(), status=status)
        self._ends[entry.run_id].create_text(json.dumps(asdict(end_entry)))

    def read(self) -> DataFrame:
        """Return one row per run. A killed run stays ``STARTED`` and has no end time."""
        paths = [f"{self._folder.path}/*.json"] if self._folder.count("*.json") else []
        entries = self._folder.spark.read.schema(RUN_LOG.ddl).json(paths)
        latest_entry = max_by(struct("*"), col("end_ts").isNotNull())
        return entries.groupBy("run_id").agg(latest_entry.alias("run")).select("run.*")


def _now() -> str:
    return datetime.now().isoformat(timespec="microseconds")
