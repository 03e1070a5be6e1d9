"""One-time preparation that splits a CSV export into an initial source load and replay batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.documents import row_to_json
from wakeline.operators.cleaning import Export, clean_export, deduplicate_lines
from wakeline.operators.joins import detect_hot_keys, join_with_salting
from wakeline.operators.rows import filter_by_tables, union_by_name
from wakeline.operators.sampling import MAX_TOP_K, sample_keys
from wakeline.operators.timeline import Timeline, running_sum
from wakeline.plans.source_tables import SourceTables
from wakeline.session import run_in_parallel, materialize
from wakeline.sources.batch_files import (
    explode_batch_entries,
    read_batch_files,
    write_batch_files,
)
from wakeline.sources.csv_files import format_csv_rows, read_export, write_export
from wakeline.sources.folder import Folder, ManagedFolder
from wakeline.tables import (
    ROW_KEY_COLUMNS,
    CUSTOMERS,
    ITEMS,
    ORDER_TABLES,
    ORDERS,
    PRODUCTS,
    ROW_ID_COLUMNS,
    SELLERS,
    TRANSLATIONS,
    TableSpec,
    get_column_types,
)

BATCH_FOLDER_KEY = "replay.batch_folder"
OBSOLETE_BATCH_FOLDERS_KEY = "replay.obsolete_batch_folders"
DROPPED_LINES_TABLE = "dropped_lines"


@dataclass(frozen=True)
class SplitConfig:
    """The oldest ``initial_pct`` percent of orders are loaded; the rest are replayed in batches."""

    initial_pct: int = 70
    batch_size: int = 100

    def __post_init__(self) -> None:
        if not 0 <= self.initial_pct <= 100 or self.batch_size < 1:
            raise ValueError(
                "initial_pct must be from 0 to 100 and batch_size positive"
            )


@dataclass(frozen=True)
class PreparationResult:
    """The batch folder, the batch count and the source version after the initial load."""

    batch_folder: str
    batches: int
    source_version: int

    def rows(
        self, source: SourceTables, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the prepared rows from the source tables and batch files, with their ``batch_no``.

        ``columns`` limits which source columns are read.
        """
        columns = list(get_column_types(source.tables) if columns is None else columns)
        initial_df = source.read(at=source.store.snapshot(self.source_version))
        batch_files = read_batch_files(source.spark, self.batch_folder)
        replay_df = explode_batch_entries(
            batch_files, [table.narrowed(columns) for table in ORDER_TABLES]
        )
        combined_df = union_by_name(
            [initial_df.selectExpr("*", "0L AS batch_no"), replay_df]
        )
        return combined_df.select(*ROW_ID_COLUMNS, "batch_no", *columns)


def _assign_batches(lines: DataFrame, split: SplitConfig) -> DataFrame:
    """Assign each line a ``batch_no``, or a ``reason`` if it is rejected.

    Expects the materialized output of ``deduplicate_lines``. Orders are ranked by purchase time
    (nulls last), then by id; batch 0 is the initial load. Items and payments inherit their order's
    batch. All other tables are loaded in full. Only keys are shuffled and materialized to compute
    the assignment.
    """
    key_stats = materialize(
        lines.where("reason IS NULL")
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            F.expr("count(*) AS variants"),
            F.expr("max(order_purchase_timestamp) AS bought"),
        )
        .where(f"variants > 1 OR src_table = '{ORDERS.name}'")
    )
    orders = key_stats.where("variants = 1").selectExpr("row_key AS order_id", "bought")
    order_count = orders.count()
    initial_count = order_count * split.initial_pct // 100
    timeline = Timeline.of(
        orders, [], ["bought IS NULL", "bought", "order_id"], size=order_count
    )
    batch_no_expr = f"IF(place <= {initial_count}, 0, (place - {initial_count} - 1) DIV {split.batch_size} + 1)"
    ranked_orders = timeline.measure(place=running_sum("1")).rows
    order_batches = materialize(
        ranked_orders.selectExpr("order_id", f"{batch_no_expr} AS order_batch")
    )

    join_key_expr = "row_key || '|' || src_table AS identity"
    conflicts = key_stats.where("variants > 1").selectExpr(join_key_expr, "variants")
    batched_df = join_with_salting(
        lines.selectExpr("*", join_key_expr), order_batches, "order_id", "left"
    )
    hot_keys = detect_hot_keys(conflicts, "identity", counted_as="variants")
    joined_df = join_with_salting(
        batched_df, conflicts, "identity", "left", lines.columns, hot_keys
    )
    reason_expr = """coalesce(reason, IF(variants > 1, 'conflict', NULL),
        IF(order_id IS NOT NULL AND order_batch IS NULL, 'no_order', NULL))"""
    flagged_df = joined_df.withColumn("reason", F.expr(reason_expr))
    return flagged_df.selectExpr(
        *lines.columns,
        "IF(reason IS NULL, coalesce(order_batch, 0L), NULL) AS batch_no",
    )


def _get_dropped_lines(lines: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Return ``(src_table, row_key, reason, line_count, payload)`` for each dropped line."""
    return lines.where("reason IS NOT NULL OR line_count > 1").selectExpr(
        *ROW_ID_COLUMNS,
        "coalesce(reason, 'repeat') AS reason",
        "line_count - IF(batch_no IS NULL, 0, 1) AS line_count",
        f"coalesce(payload, {row_to_json(tables)}) AS payload",
    )


def prepare(
    source: SourceTables,
    export: Export,
    output_folder: str,
    split: SplitConfig = SplitConfig(),
) -> PreparationResult:
    """Overwrite the source tables with the initial load and write the other orders as batch files.

    Lines that cannot be loaded go to the ``dropped_lines`` table. Batches are written to a new
    subfolder of ``output_folder``. The commit that overwrites the tables also resets the replay
    and points it at that subfolder, so batches from an earlier preparation are never replayed into
    this one. The previous batch folder is recorded under ``OBSOLETE_BATCH_FOLDERS_KEY``.
    """
    batch_folder = ManagedFolder(Folder(source.spark, output_folder), "batches")
    with source.store.transaction() as txn:
        txn.remove_on_failure(batch_folder)
        # Materialize so the three writes do not each repeat the shuffle joining lines to orders.
        lines = materialize(
            _assign_batches(materialize(deduplicate_lines(export)), split)
        )
        initial_df = lines.where("batch_no = 0")
        replay_df = lines.where("batch_no > 0")
        write_tasks = [
            lambda: write_batch_files(
                replay_df, batch_folder.path, source.order_tables
            ),
            lambda: source.replace_all(txn, initial_df),
            lambda: txn.overwrite(
                DROPPED_LINES_TABLE, _get_dropped_lines(lines, source.tables)
            ),
        ]
        batch_count, *_ = run_in_parallel(
            source.spark, write_tasks, lambda task: task()
        )
        if BATCH_FOLDER_KEY in txn.properties:
            obsolete_folders = txn.properties.setdefault(OBSOLETE_BATCH_FOLDERS_KEY, [])
            obsolete_folders.append(txn.properties[BATCH_FOLDER_KEY])
        txn.properties[BATCH_FOLDER_KEY] = batch_folder.path
    return PreparationResult(batch_folder.path, batch_count, txn.version)


def prepare_from_csv(
    source: SourceTables,
    csv_folder: str,
    output_folder: str,
    split: SplitConfig = SplitConfig(),
    multiline: bool = True,
) -> PreparationResult:
    """Read an export from a folder of CSV files and run ``prepare`` on it."""
    export = read_export(source.spark, csv_folder, source.tables, multiline)
    return prepare(source, export, output_folder, split)


def sample_practice_subset(rows: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample ``sample_size`` orders and their related rows from a materialized union of tables.

    Related rows are the orders' items, payments and customers, the items' products and sellers,
    and all category translations. A ``sample_size`` of 0 returns all rows.
    """
    if sample_size == 0:
        return rows
    sampled_ids = sample_keys(
        filter_by_tables(rows, [ORDERS]), sample_size, seed
    ).selectExpr("row_key AS order_id")
    order_rows = filter_by_tables(rows, ORDER_TABLES)
    if sample_size <= MAX_TOP_K:
        sampled_rows = order_rows.join(
            sampled_ids.hint("broadcast"), "order_id", "left_semi"
        )
    else:
        sampled_rows = join_with_salting(
            order_rows, sampled_ids, "order_id", "left_semi"
        )
    sampled_rows = materialize(sampled_rows)
    foreign_keys = [
        (name, column) for t in (ORDERS, ITEMS) for column, name in t.parents.items()
    ]
    stack_args = ", ".join(f"'{name}', {column}" for name, column in foreign_keys)
    parent_keys = sampled_rows.selectExpr(
        f"stack({len(foreign_keys)}, {stack_args}) AS (src_table, row_key)"
    )
    parent_rows = filter_by_tables(rows, [CUSTOMERS, PRODUCTS, SELLERS]).join(
        parent_keys.distinct(), ["src_table", "row_key"], "left_semi"
    )
    return union_by_name(
        [filter_by_tables(rows, [TRANSLATIONS]), parent_rows, sampled_rows]
    )


def write_practice_subset(
    export: Export, csv_folder: str, sample_size: int, seed: int
) -> DataFrame:
    """Write a smaller export using ``sample_practice_subset`` and return the sampled rows."""
    subset = materialize(
        sample_practice_subset(materialize(clean_export(export)), sample_size, seed)
    )
    subset_export = {
        table: format_csv_rows(filter_by_tables(subset, [table]), table)
        for table in export
    }
    write_export(subset.sparkSession, subset_export, csv_folder)
    return subset
