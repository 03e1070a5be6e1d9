"""Task run history and health checks."""

import json
import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import utc_now
from wakeline.functions.sql import is_in, schema_ddl, text
from wakeline.operators.rows import union_by_name
from wakeline.operators.timeline import Timeline, running_max, running_sum
from wakeline.sources.dataset import SCHEMAS
from wakeline.sources.folder import literal_path
from wakeline.sources.store import TableStore

LOAD_TASK = "T_LOAD_S3"
MERGE_TASK = "T_MERGE_MIRROR"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"
# Maximum number of runs written at once from the driver; larger batches use a Spark job.
RUNS_PER_SMALL_FILE = 5000


class RunHistory:
    """Task run log, written outside the store's transactions so failed runs are still recorded."""

    def __init__(self, store: TableStore):
        self.folder = store.folder / "runs"

    def record(
        self,
        task: str,
        state: str,
        scheduled_times: Iterable[datetime],
        error: str | None = None,
    ) -> None:
        """Record one run of the task for each scheduled time."""
        first_id = time.time_ns()
        completed_time = utc_now()
        runs = [
            {
                "run_id": first_id + offset,
                "task_name": task,
                "state": state,
                "scheduled_time": scheduled_time.isoformat(),
                "completed_time": completed_time.isoformat(),
                "error_message": error,
            }
            for offset, scheduled_time in enumerate(scheduled_times)
        ]
        self.folder.publish(
            f"{first_id}.json", "\n".join(map(json.dumps, runs)).encode()
        )

    def record_loads(self, task: str, events: DataFrame, start_time: datetime) -> None:
        """Record a successful run per load in ``events``, or one at ``start_time`` if empty."""
        loads = events.selectExpr("loaded_at AS scheduled_time").distinct()
        collected_loads = loads.orderBy("scheduled_time").take(RUNS_PER_SMALL_FILE + 1)
        if len(collected_loads) <= RUNS_PER_SMALL_FILE:
            self.record(
                task,
                SUCCEEDED,
                [load.scheduled_time for load in collected_loads] or [start_time],
            )
            return
        numbered_loads = (
            Timeline.of(loads, [], ["scheduled_time"])
            .measure(place=running_sum("1"))
            .rows
        )
        numbered_loads.selectExpr(
            f"{time.time_ns()} + place AS run_id",
            f"{text(task)} AS task_name",
            f"'{SUCCEEDED}' AS state",
            "replace(string(scheduled_time), ' ', 'T') AS scheduled_time",
            f"'{utc_now().isoformat()}' AS completed_time",
        ).write.mode("append").json(self.folder.path)

    @contextmanager
    def recording_failure(self, task: str, scheduled_time: datetime) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            self.record(
                task, FAILED, [scheduled_time], f"{type(error).__name__}: {error}"
            )
            raise

    def read(self) -> DataFrame:
        self.folder.create()
        reader = self.folder.spark.read.schema(schema_ddl(SCHEMAS["task_runs"]))
        return reader.json(literal_path(self.folder.path))


def get_recent_task_runs(
    runs: DataFrame, tasks: Sequence[str] = (LOAD_TASK, MERGE_TASK), limit: int = 20
) -> DataFrame:
    """Return the runs of ``tasks`` among the latest ``limit`` runs of any task, newest first."""
    newest_first = [F.desc("scheduled_time"), F.desc("run_id")]
    recent_runs = (
        runs.orderBy(*newest_first).limit(limit).where(is_in("task_name", tasks))
    )
    columns = ["run_id", "task_name", "state", "scheduled_time", "error_message"]
    return recent_runs.orderBy(*newest_first).select(*columns)


def find_failing_tasks(runs: DataFrame) -> DataFrame:
    """Return the tasks whose most recently recorded run failed."""
    latest_states = runs.groupBy("task_name").agg(
        F.max_by("state", "run_id").alias("state")
    )
    return latest_states.where(F.col("state") == FAILED).select("task_name")


def find_outages(
    runs: DataFrame, events: DataFrame, task: str = MERGE_TASK
) -> DataFrame:
    """Return one row per sequence of consecutive failed runs, with its event backlog.

    The backlog counts the events loaded between the surrounding successful runs. Runs and loads
    are unioned into one timeline that is segmented after each success, which avoids a range join.
    """
    completed_runs = runs.where(
        f"task_name = {text(task)} AND {is_in('state', [SUCCEEDED, FAILED])}"
    )
    runs_and_loads = union_by_name(
        [
            completed_runs.selectExpr(
                "scheduled_time AS at", "run_id", f"state = '{SUCCEEDED}' AS good"
            ),
            events.groupBy(F.col("loaded_at").alias("at")).count(),
        ]
    )
    timeline = Timeline.of(runs_and_loads, [], ["at", "run_id"]).measure(
        successes=running_sum("IF(good, 1, 0)"),
        last_good=running_max("IF(good, at, NULL)"),
    )
    segments = timeline.rows.groupBy(
        F.expr("successes - IF(good, 1, 0) AS stretch")
    ).agg(
        F.expr(
            "min_by(run_id, struct(at, run_id)) FILTER (WHERE NOT good) AS first_run_id"
        ),
        F.expr("count_if(NOT good) AS failed_runs"),
        F.expr("max(last_good) FILTER (WHERE NOT good) AS last_good_at"),
        F.expr("max(at) FILTER (WHERE good) AS recovered_at"),
        F.expr("coalesce(sum(count), 0) AS backlog_events"),
    )
    return segments.where("failed_runs > 0").drop("stretch")
