"""Continuously ingest landed change files into the raw log and merge them into the mirror."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.clock import utc_now
from wakeline.plans.mirror import Mirror, InvalidNumberError
from wakeline.plans.raw_log import RawLog
from wakeline.plans.run_history import LOAD_TASK, RunHistory
from wakeline.sources.change_files import list_change_files, read_change_files
from wakeline.sources.folder import Folder
from wakeline.sources.store import Transaction
from wakeline.streaming.runner import apply_once, start

logger = logging.getLogger(__name__)

MERGE_ATTEMPTS = 3


@dataclass(frozen=True)
class Feed:
    """A named input stream and a function that converts each micro-batch to file records.

    By default, rows pass through unchanged as ``(file_path, row_no, arrived_at, payload)`` records.
    """

    name: str
    stream: DataFrame
    records: Callable[[DataFrame], Iterable[DataFrame]] = lambda batch_df: [batch_df]


def create_landing_feed(log: RawLog, landing: Folder, name: str = "landing") -> Feed:
    """Create a feed that recursively discovers Parquet change files of any schema in a folder."""
    landing.create()

    def read_new_files(files: DataFrame) -> Iterable[DataFrame]:
        return read_change_files(
            log.unseen(log.store.snapshot(), files), landing, log.schema
        )

    return Feed(
        name, list_change_files(landing, log.schema, streaming=True), read_new_files
    )


def load_files(
    log: RawLog,
    feed: Feed,
    every: timedelta | None = None,
    after_load: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Append each new file to the raw log exactly once and record each load in the run history."""
    history = RunHistory(log.store)
    with log.store.transaction() as txn:
        log.create(txn)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        started_at = utc_now()
        last_event_id = log.last_event_id()

        def load_records(txn: Transaction) -> None:
            for records in feed.records(batch_df):
                log.load(txn, records, loader=feed.name)

        with history.recording_failure(LOAD_TASK, started_at):
            loaded = apply_once(log.store, feed.name, batch_id, load_records)
        if loaded:
            history.record_loads(LOAD_TASK, log.events(after=last_event_id), started_at)
        if after_load:
            after_load()

    return start(feed.stream, log.store, feed.name, process_batch, every)


def sync(
    mirror: Mirror, feed: Feed, every: timedelta | None = None, strict: bool = False
) -> StreamingQuery:
    """Ingest the feed and run one mirror merge per non-empty load.

    The result is independent of micro-batch boundaries and restarts, even in the middle of a load.
    If a merge keeps failing, the query stops; a restart retries it without repeating the load.
    """
    mirror.create()
    return load_files(
        mirror.log, feed, every, partial(merge_with_retries, mirror, strict)
    )


def merge_with_retries(mirror: Mirror, strict: bool = False) -> None:
    """Merge each pending load. Retries are safe because a failed merge leaves events pending."""
    for attempts_left in reversed(range(MERGE_ATTEMPTS)):
        try:
            mirror.merge(strict=strict)
            return
        except Exception as error:
            if not attempts_left or isinstance(error, InvalidNumberError):
                raise
            logger.warning("the merge failed and is tried again: %s", error)
