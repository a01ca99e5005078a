"""End-to-end CLI tests, from input files to tables in a store."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallybook.cli import main
from tallybook.registers import RULES
from tests.frames import collect_sorted_tuples


@pytest.fixture
def run(spark, capsys):
    def run_command(command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([command, *flags, "--run-time=2024-02-15T12:00"], spark)
        return capsys.readouterr().out

    return run_command


def test_close_reconciles_landing_directories_and_drafts_alert(run, store, tmp_path):
    (tmp_path / "202401" / "claims").mkdir(parents=True)
    pq.write_table(
        pa.table({"n": [1, 2]}), tmp_path / "202401" / "claims" / "part.parquet"
    )
    manifest = tmp_path / "control_202401.csv"
    manifest.write_text("Database,Tabla,Unloaded\nerp,claims,3\n")

    load_options = {
        "manifests": manifest,
        "landing": tmp_path,
        "layout": "{period}/{tabla}",
    }
    output = run(
        "close",
        store=store.root,
        sender="a@example.org",
        recipient="b@example.org",
        **load_options,
    )
    assert "202401" in output and "True" in output
    assert collect_sorted_tuples(store.ledger.read(), "copied", "run_id") == [
        (2, "run_20240215_120000")
    ]


def test_loaded_documents_can_be_exported(run, store, tmp_path):
    dump_path = tmp_path / "dump.jsonl"
    dump_path.write_text(
        json.dumps(
            {"doc_key": "R-1", "entity": "rule", "body": {"tags_config": ["#a", "#b"]}}
        )
    )
    run("load-documents", store=store.root, documents=dump_path)
    assert collect_sorted_tuples(
        store.register(RULES).read(), "id_incidencia", "tags_config"
    ) == [("R-1", "#a, #b")]

    run("export", store=store.root, to=tmp_path / "csv")
    assert sorted(folder.name for folder in (tmp_path / "csv").iterdir()) == [
        "requests",
        "rules",
    ]


def test_plan_is_resolved_by_name(run, awkward_dir):
    assert "PED-2024-1000" in run("plan", name="registers.next_folio", data=awkward_dir)


def test_check_outputs_all_discrepancies_without_truncation(run, spark, tmp_path):
    table_names = sorted(f"{'long_' * 20}{n}" for n in range(150))
    manifest = tmp_path / "control_203001.csv"
    manifest.write_text(
        "\n".join(["Database,Tabla,Unloaded", *(f"erp,{n},1" for n in table_names)])
    )

    output_lines = run("check", manifests=manifest, landing="catalog:").splitlines()
    assert sorted(line.split(",")[2] for line in output_lines[1:]) == table_names
    run("check", manifests=manifest, landing="catalog:", to=tmp_path / "out")
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out")), "tabla"
    ) == list(zip(table_names))
