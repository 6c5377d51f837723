"""Log start, progress and termination events for a session's streaming queries."""

import logging

from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

log = logging.getLogger(__name__)


class ProgressLogListener(StreamingQueryListener):
    """Logs the offsets read from each source. Register it with ``spark.streams.addListener``.

    For logging only: Spark may drop listener events, so ingestion and the ledger never rely on them.
    """

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        log.info("stream %s started", event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        for source in progress.sources:
            log.info(
                "stream %s, batch %d, %d ms: read %s from %s to %s",
                progress.id,
                progress.batchId,
                progress.batchDuration,
                source.description,
                source.startOffset,
                source.endOffset,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.exception:
            log.error("stream %s failed: %s", event.id, event.exception)
        else:
            log.info("stream %s ended", event.id)
