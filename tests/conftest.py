import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import shop
from tests.support import lower_size_thresholds
from wakeline.session import build_session

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    # Make the package importable by Spark's Python workers from any working directory.
    search_path = [str(Path(__file__).parents[1]), os.environ.get("PYTHONPATH")]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, search_path))
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            # This zone has a DST transition in the two weeks of data; results must be unaffected.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            # The tests run many short jobs, so compilation dominates the runtime.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample datasets", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the directories of a sample dataset, a small edge-case dataset and an empty one."""
    return {
        "sample": str(samples / "sf0.01"),
        "odd": shop.write(
            shop.generate_edge_case_tables(seed=1), tmp_path_factory.mktemp("odd")
        ),
        "empty": shop.write({}, tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def tiny_tasks(monkeypatch: pytest.MonkeyPatch) -> None:
    lower_size_thresholds(monkeypatch)
