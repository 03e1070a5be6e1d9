"""Read CDC topics: one topic per table, with messages encoded as JSON envelopes.

An envelope has an ``op`` (``r`` snapshot, ``c`` create, ``u`` update, ``d`` delete), the row
images ``before`` and ``after``, and the commit timestamp in ``source.ts_ms``. It is either the
message value itself, or the value's ``payload`` field when the value also includes a schema.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.clock import from_micros
from wakeline.functions.documents import field_to_text, parse_document, parse_fields
from wakeline.functions.sql import pushdown_barrier, quoted, struct_type, text
from wakeline.functions.values import parse_as
from wakeline.tables import TableSpec

TOPIC_PREFIX = "dbserver1.inventory."

_ENVELOPE_OBJECT_FIELDS = ("before", "after", "source")
_OP_EXPR_TEMPLATE = "decode({op}, 'r', 'I', 'c', 'I', 'u', 'U', 'd', 'D')"
_EPOCH_MILLIS_PATTERN = text(r"^\d{13}\z")


def subscribe(
    spark: SparkSession, bootstrap_servers: str, prefix: str = TOPIC_PREFIX
) -> DataFrame:
    """Stream the topics from Kafka. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribePattern": rf"\Q{prefix}\E.*",
        "startingOffsets": "earliest",
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the topic message schema."""
    return records_df.selectExpr(
        "topic AS topic_name",
        "partition AS partition_no",
        "offset AS offset_no",
        f"{from_micros('unix_micros(timestamp)')} AS message_ts",
        "CAST(key AS STRING) AS message_key",
        "CAST(value AS STRING) AS message_value",
    )


def decode_messages(messages_df: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Parse the CDC envelopes from topics that start with ``prefix``.

    Adds ``src_table`` and ``status``: ``tombstone`` for a null value, ``ok`` for a known op with
    its row image, otherwise ``rejected``. An ``ok`` message also gets ``op`` (I, U or D),
    ``commit_ts`` and the JSON strings ``before`` and ``image``. ``image`` is the before image for
    deletes and the after image otherwise.
    """
    # Parse as structs too: as strings, JSON objects look the same as strings that contain JSON.
    object_fields = dict.fromkeys(_ENVELOPE_OBJECT_FIELDS, "struct<ts_ms: string>")
    struct_schema = text(
        struct_type({**object_fields, "payload": struct_type(object_fields)})
    )
    string_fields = dict.fromkeys(["payload", "op", "before", "after"], "string")
    payload_expr = parse_document("_outer.payload", string_fields)

    def struct_field_expr(name: str) -> str:
        return f"IF(_shape.payload IS NULL, _shape.{name}, _shape.payload.{name})"

    def row_image_expr(name: str) -> str:
        return f"IF({struct_field_expr(name)} IS NULL, NULL, {field_to_text(f'_envelope.{name}')})"

    parsed_df = (
        messages_df.where(f"startswith(topic_name, {text(prefix)})")
        .selectExpr(
            "*",
            f"{parse_document('message_value', string_fields)} AS _outer",
            f"from_json(message_value, {struct_schema}, map('mode', 'PERMISSIVE')) AS _shape",
        )
        .selectExpr(
            "*", f"IF(_shape.payload IS NULL, _outer, {payload_expr}) AS _envelope"
        )
        .selectExpr("*", f"{_OP_EXPR_TEMPLATE.format(op='_envelope.op')} AS _op")
        .selectExpr(
            "*",
            f"IF(_op = 'D', {row_image_expr('before')}, {row_image_expr('after')}) AS _image",
            f"{struct_field_expr('source')}.ts_ms AS _millis",
        )
        .selectExpr("*", "_op IS NOT NULL AND _image IS NOT NULL AS _ok")
    )
    commit_ts = from_micros("CAST(_millis AS BIGINT) * 1000")
    output_exprs = {
        "status": "IF(_ok, 'ok', IF(message_value IS NULL, 'tombstone', 'rejected'))",
        "op": "IF(_ok, _op, NULL)",
        "commit_ts": f"IF(_ok AND _millis RLIKE {_EPOCH_MILLIS_PATTERN}, {commit_ts}, NULL)",
        "image": "IF(_ok, _image, NULL)",
        "before": f"IF(_ok, {row_image_expr('before')}, NULL)",
    }
    table_expr = f"substring(topic_name, {len(prefix) + 1}) AS src_table"
    return parsed_df.selectExpr(
        *messages_df.columns, table_expr, pushdown_barrier(output_exprs)
    )


def parse_table_changes(
    messages_df: DataFrame, table: TableSpec, prefix: str = TOPIC_PREFIX
) -> DataFrame:
    """Return one table's ``ok`` messages with ``image`` and ``before`` parsed as typed structs.

    Rows with a null key column are dropped. A missing ``before`` becomes a struct of nulls.
    """

    def typed_struct_expr(col: str) -> str:
        struct_args = ", ".join(
            f"{text(name)}, {parse_as(dtype, field_to_text(f'{col}.{quoted(name)}', dtype))}"
            for name, dtype in table.columns.items()
        )
        return f"named_struct({struct_args}) AS {col}"

    metadata_cols = ["partition_no", "offset_no", "op", "commit_ts"]
    parsed_images = {
        col: parse_fields(col, table.columns) for col in ("image", "before")
    }
    return (
        decode_messages(
            messages_df.where(f"topic_name = {text(prefix + table.name)}"), prefix
        )
        .where("status = 'ok'")
        .selectExpr(*metadata_cols, pushdown_barrier(parsed_images))
        .selectExpr(
            *metadata_cols, typed_struct_expr("image"), typed_struct_expr("before")
        )
        .where(" AND ".join(f"image.{key} IS NOT NULL" for key in table.keys))
    )
