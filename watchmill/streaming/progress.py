"""Row count reporting for a stream's output tables, without scanning them."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from watchmill.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamTotals:
    """Row counts at the end of a micro-batch for the tables rewritten or appended to so far."""

    batch_id: int
    version: int
    row_counts: dict[str, int]
    seconds: float

    def __str__(self) -> str:
        summary = ", ".join(
            f"{name} {count:,}" for name, count in sorted(self.row_counts.items())
        )
        return f"Batch {self.batch_id} took {self.seconds:.1f} s; rows as of version {self.version}: {summary}"


class TotalsListener(StreamingQueryListener):
    """Reports ``StreamTotals`` when a stream commits to ``store``. Register it on ``spark.streams`` before starting the query.

    Counts are collected at write time and committed with the data, so a replayed batch is not double-counted.
    """

    def __init__(self, store: Store, report: Callable[[StreamTotals], None] = log.info):
        self._outset = Store(store.spark, store.root, seed=store)
        self._reported_version = self._outset.version
        self._report = report

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        log.debug("Stream %s has started", event.name)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        baseline, progress = self._outset, event.progress
        if not (progress.name or "").endswith(baseline.root):
            return
        store = Store(baseline.spark, baseline.root)
        if store.version > self._reported_version:
            self._reported_version = store.version
            changed_tables = [
                name
                for name, table in store.catalog.items()
                if table != baseline.catalog.get(name)
            ]
            row_counts = {name: store.row_count(name) for name in changed_tables}
            self._report(
                StreamTotals(
                    progress.batchId,
                    store.version,
                    row_counts,
                    progress.batchDuration / 1000,
                )
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        log.debug("Stream %s has ended", event.id)
