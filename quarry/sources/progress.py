"""An append-only log of finished steps, kept in a shared folder.

Long jobs (seeding rounds, refinement steps, merged batches) record each finished step
here, so that a job restarted on any machine skips what is done. Every step leaves a
one-row marker ``(step, path, value)``, written as a single file to a fresh folder; a
marker becomes visible all at once, when its file is committed. Small results (a drawn
seed, the sums of one refinement step) travel inside the marker as JSON. A large
result is written to its own fresh folder first and its marker, naming that folder,
only after the write has committed, so a crash leaves at worst an unreferenced folder
and never a half-visible step. If two attempts finish the same step, both markers are
valid and the first by path wins; steps are deterministic, so both hold the same
rows. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import json
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER_SCHEMA = "step string, path string, value string"


class ProgressLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._committed: dict[str, tuple[str | None, str | None]] | None = None
        self._pending: list[threading.Thread] = []
        self._errors: list[BaseException] = []

    def _markers(self) -> dict[str, tuple[str | None, str | None]]:
        if self._committed is None:
            try:
                rows = (
                    self.spark.read.schema(MARKER_SCHEMA)
                    .option("recursiveFileLookup", "true")
                    .parquet(f"{self.root}/commits")
                    .groupBy("step")
                    .agg(F.min_by(F.struct("path", "value"), F.coalesce("path", F.lit(""))).alias("m"))
                    .collect()
                )
            except AnalysisException as exc:
                if "PATH_NOT_FOUND" not in str(exc):
                    raise
                rows = []
            self._committed = {r["step"]: (r["m"]["path"], r["m"]["value"]) for r in rows}
        return self._committed

    def _commit(self, step: str, path: str | None, value: str | None, attempt: str) -> None:
        marker = self.spark.createDataFrame([(step, path, value)], MARKER_SCHEMA)
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/commits/{step}-{attempt}")
        self._markers().setdefault(step, (path, value))

    def steps(self) -> list[str]:
        """Names of all committed steps."""
        return sorted(self._markers())

    def has(self, step: str) -> bool:
        return step in self._markers()

    def load(self, step: str) -> DataFrame | None:
        """The table of a committed large step, or None."""
        found = self._markers().get(step)
        if found is None or found[0] is None:
            return None
        return self.spark.read.parquet(found[0])

    def value(self, step: str):
        """The JSON value of a committed small step, or None."""
        found = self._markers().get(step)
        if found is None or found[1] is None:
            return None
        return json.loads(found[1])

    def record(self, step: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the result of ``step`` and return it read back from storage,
        which also cuts the lineage of iterative plans."""
        attempt = uuid.uuid4().hex
        path = f"{self.root}/data/{step}-{attempt}"
        df.write.mode("errorifexists").parquet(path)
        self._commit(step, path, None, attempt)
        return self.load(step)

    def record_value(self, step: str, value, background: bool = False) -> None:
        """Record a small JSON-serializable result of ``step``. With ``background``
        the marker is written by a separate thread while the caller goes on; call
        ``flush`` before relying on it. A step whose marker was not written yet is
        simply redone after a restart."""
        text = json.dumps(value)
        self._markers().setdefault(step, (None, text))
        attempt = uuid.uuid4().hex
        if not background:
            self._commit(step, None, text, attempt)
            return

        def write() -> None:
            try:
                self._commit(step, None, text, attempt)
            except BaseException as exc:  # re-raised by flush on the caller's thread
                self._errors.append(exc)

        thread = threading.Thread(target=write, daemon=True)
        thread.start()
        self._pending.append(thread)

    def flush(self) -> None:
        """Wait for background markers; raise the first error any of them met."""
        while self._pending:
            self._pending.pop().join()
        if self._errors:
            raise self._errors[0]
