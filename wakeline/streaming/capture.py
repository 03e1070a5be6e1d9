"""Streaming jobs that continuously capture changes from a source."""

from datetime import timedelta

from pyspark.sql.streaming import StreamingQuery

from wakeline.plans.capture import ChangeCapture
from wakeline.plans.source_tables import SourceTables
from wakeline.sources.database import Database
from wakeline.streaming.runner import schedule_job, start, stream_commits

# Maximum delay before pending changes are written to a change file.
CAPTURE_INTERVAL = timedelta(minutes=1)


def follow_source(
    capture: ChangeCapture, every: timedelta | None = CAPTURE_INTERVAL
) -> StreamingQuery:
    """Run the initial full load if needed, then write change files for new source commits."""
    capture.start()
    commits_df = stream_commits(capture.source.store)
    return start(
        commits_df,
        capture.store,
        "capture",
        lambda batch_df, batch_id: capture.poll(),
        every,
    )


def follow_database(
    capture: ChangeCapture,
    database: Database,
    every: timedelta | None = CAPTURE_INTERVAL,
) -> StreamingQuery:
    """Capture changes by periodically diffing the database against the capture's source tables.

    This needs no access to the transaction log, but scans every table in full on each poll and
    captures only the net change to a row between polls.
    """
    source = SourceTables(
        capture.source.spark, capture.source.store.folder.path, capture.tables
    )

    def sync_and_capture() -> None:
        source.sync_to(database.read(source.spark, source.tables))
        capture.start()
        capture.poll()

    return schedule_job(capture.store, "database", sync_and_capture, every)
