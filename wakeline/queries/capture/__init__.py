"""Queries for capturing the source as change files and auditing table selection rules."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.paths import INCLUDE_ALL_RULES, SelectionRules
from wakeline.functions.sql import is_in
from wakeline.operators.cleaning import clean_export
from wakeline.operators.diff import diff_snapshots
from wakeline.plans.capture import (
    ChangeCapture,
    build_full_load_snapshot,
    audit_replicated_tables,
)
from wakeline.plans.mirror import STORAGE, Mirror
from wakeline.plans.raw_log import RawLog
from wakeline.plans.source_tables import SourceTables
from wakeline.queries.stores import create_scratch_store, create_source_tables
from wakeline.session import create_scratch_folder
from wakeline.sources.dataset import Dataset
from wakeline.streaming.sync import create_landing_feed, sync
from wakeline.tables import (
    ALL_TABLES,
    ROW_ID_COLUMNS,
    get_column_types,
    get_table_names,
)

INCLUDE_RULES = (("ecommerce", "%"), ("public", "%"))
RECAPTURE_RULES = (("public", "order%"), ("%", "sellers"), ("ecommerce", "%"))


def capture_full_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored export as full-load change files and read them back."""
    source = create_source_tables(Dataset(spark, data_dir), ALL_TABLES)
    capture = ChangeCapture(source, create_scratch_folder(spark, "capture"))
    capture.full_load()
    return capture.read_feed()


def recapture_selected_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mirrors after a full load and a reload of selected tables from a changed source.

    ``load_no`` is the last load that included the row. A row is ``left_over`` if the second load
    included its table but no longer contained its key.
    """
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "recapture")
    source = SourceTables(spark, f"{folder}/source")
    mirror = Mirror(RawLog(create_scratch_store(spark)))

    def load_and_sync(df: DataFrame, rules: SelectionRules) -> ChangeCapture:
        capture = ChangeCapture(source.load(df), f"{folder}/landing", rules=rules)
        sync(mirror, create_landing_feed(mirror.log, capture.full_load()))
        return capture

    load_and_sync(
        build_full_load_snapshot(dataset.events(), ALL_TABLES), INCLUDE_ALL_RULES
    )
    first_load_max_id = mirror.log.last_event_id() or 0
    mirror.close_loads()
    reloaded_tables = get_table_names(
        load_and_sync(clean_export(dataset.export()), RECAPTURE_RULES).tables
    )
    return STORAGE.read(
        mirror.store.snapshot(), *get_table_names(ALL_TABLES)
    ).selectExpr(
        *ROW_ID_COLUMNS,
        *get_column_types(ALL_TABLES),
        f"IF(_event_id > {first_load_max_id}, 2, 1) AS load_no",
        f"load_no = 1 AND {is_in('src_table', reloaded_tables)} AS left_over",
    )


def capture_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that turn the log's full load into the CSV export."""
    dataset = Dataset(spark, data_dir)
    full_load_df = build_full_load_snapshot(dataset.events(), ALL_TABLES)
    return diff_snapshots(full_load_df, clean_export(dataset.export()), ALL_TABLES)


def select_replicated_tables(
    spark: SparkSession, data_dir: str, rules: SelectionRules = INCLUDE_RULES
) -> DataFrame:
    """Report which staged schemas and tables match the include rules and what would be loaded."""
    return audit_replicated_tables(
        Dataset(spark, data_dir).read("staged_changes"), rules
    )
