import pytest

from loanloom import catalog
from loanloom.cli import main
from loanloom.sources.store import replace
from tests.helpers import collect_tuples


def test_run_passes_job_options_and_writes_output(spark, extracts, tmp_path):
    data_dir = extracts(
        transaction_ledger=[{"id": 1, "amount": 5}, {"id": 2, "amount": 6}]
    )
    output_dir = str(tmp_path / "found")
    options = [
        "--min-amount",
        "none",
        "--max-amount",
        "5.5",
        "--since",
        "2024-12-31T23:00",
    ]
    main(["run", "ledger_monitor", data_dir, *options, "--output", output_dir])
    assert collect_tuples(spark.read.parquet(output_dir), "entry_id") == [(1,)]


def test_load_reports_run_status(spark, extracts, store, capsys):
    data_dir = extracts(app_user=[{"id": 1, "role": None}])
    main(["load", data_dir, store.root, "--run-date", "2025-02-01", "--dry-run"])
    assert "run 1: partial" in capsys.readouterr().out


def test_replaced_directories_are_listed_as_unused(spark, store, capsys):
    for _ in range(3):
        store.commit(replace("numbers", spark.range(1)))
    main(["unused", store.root])
    assert len(capsys.readouterr().out.split()) == 2


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(catalog.jobs()) <= set(capsys.readouterr().out.split())
