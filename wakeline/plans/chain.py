"""End-to-end pipeline: CSV export, source tables, replay, change files, raw log and mirror."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from wakeline.functions.clock import utc_now
from wakeline.operators.cleaning import Export
from wakeline.plans.capture import ChangeCapture
from wakeline.plans.mirror import Mirror
from wakeline.plans.prepare import PreparationResult, SplitConfig, prepare
from wakeline.plans.raw_log import RawLog
from wakeline.plans.replay import replay
from wakeline.plans.source_tables import SourceTables
from wakeline.sources.store import TableStore


@dataclass(frozen=True)
class PipelineResult:
    preparation: PreparationResult
    source: SourceTables
    capture: ChangeCapture
    mirror: Mirror


def run_pipeline(
    spark: SparkSession, export: Export, output_dir: str, split_config: SplitConfig
) -> PipelineResult:
    """Run every stage once in a fresh ``output_dir``; each stage reads the previous stage's files."""
    source = SourceTables(spark, f"{output_dir}/source", list(export))
    capture = ChangeCapture(source, f"{output_dir}/landing")
    mirror = Mirror(RawLog(TableStore(spark, f"{output_dir}/warehouse")), source.tables)
    if mirror.store.latest_version():
        raise FileExistsError(f"{output_dir} already holds a mirror")

    preparation = prepare(source, export, f"{output_dir}/replay", split_config)
    landing = capture.full_load()
    replay(source)
    capture.poll()
    mirror.log.load_folder(landing)
    # Merge in one run so that changes apply in commit order, however the files were batched into loads.
    mirror.merge(utc_now())
    return PipelineResult(preparation, source, capture, mirror)
