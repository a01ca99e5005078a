"""Tests for the on-disk format of CSV exports and report files."""

import csv
import io

from tallybook.functions.text import BYTE_ORDER_MARK
from tallybook.jobs import exports
from tallybook.schemas import INCIDENT, LEDGER, REQUEST, RULE, USER
from tests.awkward_dataset import TEXTS
from tests.frames import NOW, create_df, collect_sorted_tuples


def read_file_contents(folder, pattern="part-*"):
    return [file.read_bytes().decode() for file in sorted(folder.glob(pattern))]


def test_special_characters_round_trip_through_standard_csv_reader(spark, tmp_path):
    texts = [*TEXTS, "\x00", "a\x00b", '"', "\\", ",", "\r", "\n", ' "a" ']
    rows = [
        {"id_bitacora": f"#{i:02d}", "descripcion_error": text}
        for i, text in enumerate(texts)
    ]
    exported_df = exports.export_incidents(
        create_df(spark, INCIDENT, rows), str(tmp_path / "out"), NOW
    )

    contents = read_file_contents(tmp_path / "out")
    assert all(
        content.startswith(f"{BYTE_ORDER_MARK}id_bitacora,poliza_nk,")
        for content in contents
    )
    parsed_rows = [
        row
        for content in contents
        for row in csv.DictReader(io.StringIO(content[1:], newline=""))
    ]
    expected = [(row["id_bitacora"], row["descripcion_error"] or "") for row in rows]
    assert (
        sorted((row["id_bitacora"], row["descripcion"]) for row in parsed_rows)
        == expected
    )
    assert collect_sorted_tuples(exported_df, "id_bitacora", "descripcion") == expected


def test_user_export_is_filtered_and_quotes_every_value(spark, tmp_path):
    responsibilities = [
        {"linea_negocio": "Autos", "ramo": "AUTOS"},
        None,
        {"ramo": "VIDA"},
    ]
    users = [
        {
            "id_usuario": "a",
            "nombre_completo": 'El "A"',
            "responsabilidades": responsibilities,
        },
        {"id_usuario": "b"},
    ]
    exports.export_users(
        create_df(spark, USER, users).coalesce(1), str(tmp_path / "out"), ramo="VIDA"
    )
    assert read_file_contents(tmp_path / "out") == [
        '"id_usuario","nombre","email","rol","reporta_a","lineas_asignadas","status"\n'
        '"a","El ""A""","","","","[Autos-AUTOS]; [-VIDA]","INACTIVO"\n'
    ]


def test_empty_export_writes_no_file_for_rules_and_only_header_for_requests(
    spark, tmp_path
):
    rules_df = create_df(spark, RULE, [("R",)])
    assert (
        collect_sorted_tuples(
            exports.export_rules(rules_df, str(tmp_path / "rules"), ramo="VIDA")
        )
        == []
    )
    assert not (tmp_path / "rules").exists()
    assert (
        collect_sorted_tuples(
            exports.export_requests(
                create_df(spark, REQUEST, []), str(tmp_path / "requests")
            )
        )
        == []
    )
    (header,) = read_file_contents(tmp_path / "requests")
    assert header.startswith(f"{BYTE_ORDER_MARK}id,titulo,") and header.count("\n") == 1
