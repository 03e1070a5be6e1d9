"""Decode CDC topics into the raw log, to be merged into the mirror like any other events."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.clock import moment, utc_now
from wakeline.functions.documents import field_to_text, parse_fields
from wakeline.functions.sql import any_of, text
from wakeline.operators.changes import COMMIT_FIELD
from wakeline.operators.rows import row_key
from wakeline.plans.raw_log import RawLog
from wakeline.session import materialize
from wakeline.sources.keyed import append_rows
from wakeline.sources.store import Snapshot, Transaction
from wakeline.sources.topic import TOPIC_PREFIX, decode_messages
from wakeline.streaming.runner import apply_once, start
from wakeline.tables import CUSTOMERS, ORDERS, ColumnType, TableSpec

DECODED_MESSAGES = "decoded_messages"
REJECTED_MESSAGES = "rejected_messages"

_STREAM_NAME = "topics"
_OFFSET_COLUMNS = ["topic_name", "partition_no", "offset_no"]
_DECODED_COLUMNS = [
    *_OFFSET_COLUMNS,
    "src_table",
    "status",
    "op",
    "commit_ts",
    "row_key",
]
_REJECTED_COLUMNS = [*_OFFSET_COLUMNS, "message_ts", "message_key", "message_value"]


def follow_topics(
    log: RawLog,
    messages: DataFrame,
    every: timedelta | None = None,
    prefix: str = TOPIC_PREFIX,
    tables: Sequence[TableSpec] = (CUSTOMERS, ORDERS),
    after_load: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Append each valid message to the raw log exactly once, with its row image as the payload.

    The commit time is added to the payload so that merges order messages and change files the
    same way. Every message is recorded in ``decoded_messages``, with a ``row_key`` if it belongs
    to one of ``tables``. Invalid messages are stored in full in ``rejected_messages``.
    """
    decoded = _decode_messages(messages, prefix, tables)
    with log.store.transaction() as txn:
        log.create(txn)
        txn.declare(DECODED_MESSAGES, dict(decoded.select(*_DECODED_COLUMNS).dtypes))
        txn.declare(REJECTED_MESSAGES, dict(decoded.select(*_REJECTED_COLUMNS).dtypes))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_once(
            log.store,
            _STREAM_NAME,
            batch_id,
            lambda txn: _write_messages(log, txn, batch_df),
        )
        if after_load:
            after_load()

    return start(decoded, log.store, _STREAM_NAME, process_batch, every)


def _write_messages(log: RawLog, txn: Transaction, decoded: DataFrame) -> None:
    new_messages = _filter_new_messages(txn, materialize(decoded.distinct()))
    append_rows(txn, DECODED_MESSAGES, new_messages.select(*_DECODED_COLUMNS))
    append_rows(
        txn,
        REJECTED_MESSAGES,
        new_messages.where("status = 'rejected'").select(*_REJECTED_COLUMNS),
    )
    events = new_messages.where("status = 'ok'").selectExpr(
        "src_table",
        "op",
        "payload",
        "format_string('%s/%05d', topic_name, partition_no) AS src_file",
        f"{moment(utc_now())} AS loaded_at",
        "offset_no AS row_no",
    )
    log.append(txn, events, loader=_STREAM_NAME)


def _decode_messages(
    messages: DataFrame, prefix: str, tables: Sequence[TableSpec]
) -> DataFrame:
    """Decode messages, adding ``row_key`` and ``payload``. Keep raw values only if rejected."""
    key_types = {key: ColumnType.TEXT for table in tables for key in table.keys}
    row_fields = "nullif(substring(image, 2, length(image) - 2), '')"
    commit_field = f"""'"{COMMIT_FIELD}":"' || CAST(commit_ts AS STRING) || '"'"""
    payload_expr = f"'{{' || concat_ws(',', {row_fields}, {commit_field}) || '}}'"
    return (
        decode_messages(messages, prefix)
        .selectExpr("*", f"{parse_fields('image', key_types)} AS cells")
        .selectExpr(
            "*", *(f"{field_to_text(f'cells.{key}')} AS {key}" for key in key_types)
        )
        .selectExpr(
            "* EXCEPT (image, before, cells, message_value)",
            f"{row_key(tables)} AS row_key",
            "IF(status = 'rejected', message_value, NULL) AS message_value",
            f"IF(status = 'ok', {payload_expr}, NULL) AS payload",
        )
        .drop(*key_types)
    )


def _filter_new_messages(snapshot: Snapshot, batch_df: DataFrame) -> DataFrame:
    """Drop messages that an earlier micro-batch already processed.

    To avoid scanning the full history, each partition is only checked from the batch's minimum
    offset onwards.
    """
    if not snapshot.parts[DECODED_MESSAGES]:
        return batch_df
    min_offsets = (
        batch_df.groupBy("topic_name", "partition_no").min("offset_no").collect()
    )
    offset_filter = any_of(
        f"(topic_name = {text(topic)} AND partition_no = {partition} AND offset_no >= {offset})"
        for topic, partition, offset in min_offsets
    )
    processed_messages = snapshot.read(DECODED_MESSAGES).where(offset_filter)
    return materialize(batch_df.join(processed_messages, _OFFSET_COLUMNS, "left_anti"))
