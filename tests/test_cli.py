"""End-to-end tests for the CLI commands, in the order a user would run them."""

import re
import shlex
from collections.abc import Callable

import pytest

from tests.support import to_multiset, insert_demo_orders
from wakeline.cli import main
from wakeline.operators.cleaning import clean_export
from wakeline.plans.source_tables import SourceTables
from wakeline.sources.csv_files import read_export, write_export
from wakeline.sources.dataset import Dataset


@pytest.fixture
def run(spark, tmp_path, capsys) -> Callable[..., str]:
    """Provide a CLI runner that expands ``@`` to the test's temp directory and returns stdout."""

    def run_command(command_line: str, status: int = 0) -> str:
        assert (
            main(
                [arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command_line)]
            )
            == status
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def csv_export(spark, samples, tmp_path) -> None:
    write_export(
        spark, Dataset(spark, str(samples / "sf0.001")).export(), f"{tmp_path}/csv"
    )


def test_csv_export_round_trips_through_mirror(spark, tmp_path, csv_export, run):
    assert "Duplicate keys" in run("check-export --csv-dir @csv", status=1)
    run("subset --csv-dir @csv --out-dir @small --orders 40")
    prepare_output = run(
        "prepare --csv-dir @small --source @db --out-dir @replay --batch-size 5"
    )
    assert "3 batches" in prepare_output
    run(
        "capture --source @db --landing @landing --schema shop --once --include sh% order%"
    )
    sync_command = "sync --landing @landing --schema shop --target @dw --once"
    run(sync_command)

    run("trickle --source @db --once")
    assert "ok: the last applied batch is 2" in run(
        "replay --source @db --max-batches 1"
    )
    insert_demo_orders(SourceTables(spark, f"{tmp_path}/db"), 2)
    run("demo-deliver --source @db")
    run("add-payments --source @db")
    run("capture --source @db --landing @landing --schema shop --once")
    run(sync_command)
    deleted_order_id = run("demo-delete --source @db").split()[-1]
    run("capture --source @db --landing @landing --schema shop --once")
    run("load --landing @landing --schema shop --target @dw")
    assert run("merge --target @dw --strict") == "SUCCEEDED\n"

    assert re.search(
        rf"{deleted_order_id}\| *delivered\| *true", run("check --target @dw")
    )
    assert deleted_order_id in run(
        "sql --target @dw 'SELECT order_id FROM orders WHERE _deleted'"
    )
    run("export --target @dw --out-dir @back")
    exported_df = clean_export(read_export(spark, f"{tmp_path}/back"))
    assert to_multiset(exported_df) == to_multiset(
        SourceTables(spark, f"{tmp_path}/db").read()
    )


def test_runs_query_by_name(spark, tmp_path, datasets, run):
    run(f"query check_live_counts --data-dir {datasets['sample']} --out-dir @counts")
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 7


def test_merge_rejects_missing_target_without_creating_it(tmp_path, run):
    with pytest.raises(SystemExit, match="holds no raw log"):
        run("merge --target @typo")
    assert not (tmp_path / "typo").exists()
