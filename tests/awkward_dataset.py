"""Generate a small synthetic test dataset in which nearly every value is an edge case."""

import json
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallybook.schemas import TABLES

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NBSP = "\N{NO-BREAK SPACE}"
MAX_BIGINT = 2**63 - 1

TEXTS = [
    None,
    "",
    " ",
    "RFC corto",
    " rfc corto ",
    "Cierre de MIGRACIÓN",
    "al 100% & <b>'x'</b>",
    'dijo "sí", luego no',
    "fin\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#nota",
    f"\t{NBSP}",
    '""',
    "migracio\N{COMBINING ACUTE ACCENT}n \N{GRINNING FACE}",
    "null",
    f"{BOM}x",
    "largo " * 900 + "rfc",
]
TIMESTAMPS = [
    None,
    datetime(2022, 4, 3, 8, 30),
    datetime(2023, 1, 31, 23, 59, 59, 999999),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 12, 1),
    datetime(2024, 1, 1, 14),
    datetime(2024, 1, 1, 14, 0, 0, 1),
    datetime(2024, 2, 14, 23),
    datetime(2024, 2, 15, 12),
    datetime(2024, 2, 17),
    datetime(2024, 3, 1, 3),
]
DATES = [
    None,
    date(2023, 5, 1),
    date(2024, 2, 15),
    date(2024, 2, 16),
    date(2024, 2, 29),
]
FLAGS = [True, True, True, False, None]
VALID_PERIODS = ["202310", "202312", "202401"]
INVALID_PERIODS = ["", "202313", "2023", "202401\n", "a/b=c%20*"]
TABLE_NAMES = [
    "pagos",
    "Pagos",
    "pagos ",
    'a, "b"',
    "p&g <ñ>",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
    "t" * 201,
]
DATABASES = ["erp", "ERP", "almacén_de_nombre_largo", "d" * 101]
POLICIES = [None, "", "900-120-9999001-00-01", "P-1", "p-1", "P-2 ", "P-3"]
TAX_IDS = [
    None,
    "",
    "ABC",
    "ABCD010101AB",
    "ABCD010101ABC",
    "ÑÑÑÑ010101\N{GRINNING FACE}BC",
    "XYZ",
]
BUSINESS_LINES = [None, "", "Personas", "Personas", "Personas", "Daños", "*"]
BRANCHES = [None, "", "VIDA", "VIDA", "VIDA", "AUTOS"]
SUB_BRANCHES = [None, "", "Individual", "Grupo"]
PRODUCTS = [None, "", "VI-210", "VG-240"]
SEVERITIES = [
    None,
    "",
    "ALTA",
    "ALTA",
    "MEDIA",
    "BAJA",
    "ADVERTENCIA",
    "WARNING",
    "alta",
]
INCIDENT_STATUSES = [
    None,
    "DETECTADA",
    "DETECTADA",
    "EN_PEDIMENTO",
    "ATENDIDA",
    "CERRADA-REPROCESO",
    "CERRADA-MANUAL",
    "BLOQUEADO",
]
REQUEST_STATUSES = [
    None,
    "SOLICITADO",
    "EN_PROCESO",
    "EN_PROCESO",
    "BLOQUEADO",
    "CANCELADO",
    "FINALIZADO",
]
TAG_LISTS = [
    None,
    [],
    [None],
    ["", "#Urgente"],
    ["#cierre", None, "#cierre"],
    ["#a|b", "#CIERRE"],
]
RAW_TAG_INPUTS = [
    None,
    "",
    " , ",
    f"#a,{NBSP}#AUDITORÍA\t,,#a",
    "dos  palabras\N{IDEOGRAPHIC SPACE}",
]
EMAILS = [
    None,
    "",
    "a@b",
    "a@b.example\n",
    "a@-b.example",
    "a@b..example",
    "ñ@b",
    "a@" + "b" * 64,
    "a@b@c",
    "{a}'@b-c.example",
]
CHECK_NAMES = [
    "fn_rfc_longitud",
    "fn_prima_positiva",
    "fn_moneda_catalogo",
    "fn_vigencia_orden",
    "FN_RFC_LONGITUD",
    "fn_rango",
    None,
]

INCIDENT_IDS = [f"INC-{n}" for n in range(150)] + [
    "",
    "inc-1",
    "#1",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
]
REQUEST_IDS = [f"PED-2023-{n}" for n in range(70)] + [
    "PED-2022-001",
    "PED-2024-999",
    "PED-2024-1-2",
    "PED-2024-5000\n",
    "ped-2025-7",
    "PED-2022-" + "9" * 19,
    "PED",
    "PED/1",
    "PED-1",
    " ",
    "",
]
RULE_IDS = [f"RGL-{n}" for n in range(60)]
USER_IDS = [f"@el{n}" for n in range(50)] + ["@guardia.calidad", "@yo", "ñu", "u\n", ""]

COUNT_FIELDS = [
    "3",
    "0",
    "+4",
    "-2",
    " 7\t",
    '"1,200"',
    "1,200",
    "1_000",
    "1__0",
    "_1",
    "2.5",
    "",
    "007",
    "\N{ARABIC-INDIC DIGIT THREE}",
    str(MAX_BIGINT + 1),
    str(-MAX_BIGINT - 1),
    '" 5 "',
    "5,",
]
FILLER_LINES = [
    "",
    f" {NBSP}",
    "DATABASE",
    '"Database",x,1',
    f"{BOM}Database,Tabla,Unloaded",
    ",pagos",
    ",,",
    "erp, ,1",
    "erp;pagos;1\r",
    '""',
]
JSON_EDGE_CASES = [
    None,
    7,
    1.5,
    True,
    "",
    "true",
    [],
    ["a", 1, None],
    [{}],
    {},
    '{"valor_incorrecto": "x"}',
    "2023-02-30",
    "2023-05-01",
    "2023-05-01T10:00",
    "2023-05-01T24:00",
    "2023-05-01T10:00:00.5",
    "2023-05-01 10:00",
    "2023-5-1",
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[]",
    '[{"a": 1}]',
    "7",
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    "{'a': 1}",
    '{"a": 1},0]',
]


class RowGenerator:
    """Generate random rows for each table through the method named after that table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def row(self, **choices):
        return {name: self.pick(values) for name, values in choices.items()}

    def scope(self, line="linea_negocio", sub_branch="subramo"):
        return self.row(
            **{
                line: BUSINESS_LINES,
                "ramo": BRANCHES,
                sub_branch: SUB_BRANCHES,
                "cve_producto": PRODUCTS,
            }
        )

    def manifest_lines(self):
        suffixes = [".csv", "_a b+c%41.csv", "_ñ~2.csv", "_[z].csv"]
        file_names = [
            f"control_{period}{suffix}"
            for period in VALID_PERIODS
            for suffix in suffixes
        ]
        for file_name in [
            *file_names,
            "control_202313_x.csv",
            "control_2024011.csv",
            "_otro.csv",
        ]:
            arrived_at = self.pick(TIMESTAMPS[3:7])
            line_numbers = (
                range(1, 25)
                if self.random.random() < 0.7
                else self.random.sample(range(1, 40), 12)
            )
            for line_no in line_numbers:
                table = self.pick([*TABLE_NAMES, "fantasma"]).replace('"', '""')
                database = self.pick(["", NBSP]) + self.pick(DATABASES)
                data_line = f'{database} ,"{table}",{self.pick(COUNT_FIELDS)}'
                text = self.pick(
                    [data_line, data_line, data_line, self.pick(FILLER_LINES)]
                )
                if line_no == 1:
                    text = self.pick(
                        [text, f'{BOM}"Data base" ,Tabla', "database,tabla,unloaded"]
                    )
                yield {
                    "source_file": file_name,
                    "line_no": line_no,
                    "arrived_at": arrived_at,
                    "line_text": text,
                }

    def landed_tables(self):
        for period in VALID_PERIODS + INVALID_PERIODS:
            for table in self.random.sample([*TABLE_NAMES, f"solo_{period}"], 7):
                yield {"period": period, "tabla": table} | self.row(
                    read_error=[None] * 6 + ["", "é" * 300]
                )

    def landed_rows(self):
        for _ in range(500):
            row = self.scope() | self.row(
                period=VALID_PERIODS * 5 + INVALID_PERIODS,
                tabla=TABLE_NAMES,
                load_no=[1] * 20 + [0, 2, 3],
                loaded_at=TIMESTAMPS,
                record_id=[None, *range(9)],
                poliza_id_nk=POLICIES[:-1],
                rfc=TAX_IDS[:-1],
                moneda=[None, "MXN", "MXN", "UDI", "mxn"],
                prima=[
                    None,
                    Decimal("0"),
                    Decimal("-0.5"),
                    Decimal("0.01"),
                    Decimal("999999999999.99"),
                ],
                fec_inicio=DATES,
                fec_fin=DATES,
                nota=TEXTS,
            )
            yield from [row] * self.pick([1, 1, 2])

    def control_ledger(self):
        historical_periods = [f"2023{month:02d}" for month in range(1, 13)]
        for period in [*historical_periods, "202212", *INVALID_PERIODS]:
            for table in self.random.sample(TABLE_NAMES, 7):
                for database in ("erp", self.pick(["", "almacén_de_nombre_largo"])):
                    yield {
                        "period": period,
                        "database": database,
                        "tabla": table,
                    } | self.row(
                        unloaded=[0, 5, 1200, -3, 2**44],
                        copied=[0, 5, 10, 1200],
                        estatus=["OK", "DISCREPANCIA", "OK", "PENDIENTE"],
                        fecha_ejecucion=TIMESTAMPS[1:],
                        run_id=[None, "run_20240215_120000"],
                        observaciones=TEXTS,
                    )

    def ledger_submissions(self):
        for submission_id in range(250):
            row = {"submission_id": submission_id} | self.row(
                period=[*VALID_PERIODS * 6, None, *INVALID_PERIODS],
                database=[None, "", "erp", "erp", "ñ" * 100, "d" * 101],
                tabla=[None, *TABLE_NAMES],
                unloaded=[None, 5, 5, MAX_BIGINT, -MAX_BIGINT - 1],
                copied=[None, 5, 0, -1],
                estatus=[None, "OK", "PENDIENTE", "DISCREPANCIA", "ok"],
                fecha_ejecucion=TIMESTAMPS[:2] + TIMESTAMPS[7:10],
                run_id=[None, "r", "r" * 200, "r" * 201],
                observaciones=TEXTS,
            )
            yield from [row] * self.pick([1, 1, 2])

    def incident(self, key):
        values = self.row(valor_incorrecto=TAX_IDS, valor_sugerido=TAX_IDS)
        return (
            {"id_bitacora": key}
            | self.scope(sub_branch="sub_ramo")
            | self.row(
                poliza_id_nk=POLICIES,
                id_pedimento_ref=[None, "nadie", *REQUEST_IDS],
                fec_deteccion=TIMESTAMPS,
                fec_actualizacion=TIMESTAMPS,
                status=INCIDENT_STATUSES,
                usuario_atencion=[None, "", "nadie", self.pick(USER_IDS)],
                severidad=SEVERITIES,
                fase_proceso=TEXTS[:4],
                descripcion_error=TEXTS + TEXTS[3:5] * 6,
                valores=[None, *[values] * 6],
                tags_config=TAG_LISTS,
                activo=FLAGS,
            )
        )

    def request(self, key):
        return (
            {"id_pedimento": key}
            | self.scope()
            | self.row(
                id_pedimento_padre=[None, ""] * 7 + ["nadie", key] * 2 + REQUEST_IDS,
                titulo=TEXTS,
                id_responsable=[None, "nadie", *USER_IDS],
                usuarios_involucrados=[*TAG_LISTS, ["@yo", "x", "x"]],
                status=REQUEST_STATUSES,
                fec_inicio=DATES,
                fec_fin=DATES,
                fec_escala=DATES,
                tags_pedimento=TAG_LISTS,
                activo=FLAGS,
                fec_status=TIMESTAMPS,
            )
        )

    def rule(self, key):
        validity = self.row(
            inicio=TIMESTAMPS[:2] + TIMESTAMPS[8:10], fin=[None, *TIMESTAMPS[7:10]]
        )
        return (
            {"id_incidencia": key}
            | self.scope(line="linea_producto")
            | self.row(
                nombre_funcion=CHECK_NAMES,
                descripcion=TEXTS,
                severidad=SEVERITIES,
                tags_config=RAW_TAG_INPUTS,
                status=[None, "ACTIVO", "INACTIVO", "activo"],
                activo=FLAGS,
                fec_status=TIMESTAMPS,
                vigencia=[None, validity],
            )
        )

    def user(self, key):
        scopes = [
            self.scope() | self.row(es_principal=FLAGS)
            for _ in range(self.pick([1, 2, 9]))
        ]
        return {"id_usuario": key} | self.row(
            nombre_completo=TEXTS,
            correo_electronico=EMAILS,
            id_reporta_a=[None, "nadie", key, key, *USER_IDS],
            rol_jerarquico=[None, "ANALISTA"],
            responsabilidades=[None, [], [None, *scopes], scopes, scopes, scopes],
            tags=RAW_TAG_INPUTS,
            activo=FLAGS[2:],
            status=[None, "ACTIVO"],
            fec_status=TIMESTAMPS,
        )

    def comment(self, key):
        return {"id_comentario": key} | self.row(
            id_pedimento=[None, "nadie", *REQUEST_IDS[-15:]],
            id_usuario_emisor=[None, "nadie", *USER_IDS],
            texto=TEXTS,
            fec_hora=TIMESTAMPS[:4],
        )

    def incidents(self):
        return map(self.incident, INCIDENT_IDS)

    def work_requests(self):
        return map(self.request, REQUEST_IDS)

    def quality_rules(self):
        return map(self.rule, RULE_IDS)

    def staff_users(self):
        return map(self.user, USER_IDS)

    def request_comments(self):
        return map(self.comment, map(str, range(120)))

    def register_calls(self):
        ids_by_entity = {
            "incident": INCIDENT_IDS,
            "request": REQUEST_IDS,
            "rule": RULE_IDS,
            "user": USER_IDS,
        }
        for call_id in range(1500):
            entity = self.pick(
                [
                    *ids_by_entity,
                    *ids_by_entity,
                    "comment",
                    "draft",
                    "scope",
                    "scope",
                    "Incident",
                ]
            )
            candidate_ids = [
                *ids_by_entity.get(entity, USER_IDS)[-12:],
                *(f"nuevo-{n}" for n in range(12)),
                None,
            ]
            if entity == "scope":
                verb = self.pick(["add", "add", "remove", "update"])
                record = self.scope() | self.row(
                    pos=[0, 0, 1, 2, 50, -1, 1.0, "0", None, 2**32, 10**30]
                )
            else:
                verb = self.pick(
                    [
                        "create",
                        "create",
                        "update",
                        "update",
                        "update",
                        "delete",
                        "patch",
                    ]
                )
                record = getattr(self, entity, self.request)(self.pick(candidate_ids))
            row = {
                "call_id": call_id,
                "entity": entity,
                "verb": verb,
                "body": self.body(record),
            }
            row |= self.row(received_at=TIMESTAMPS[1:], target_id=candidate_ids)
            yield from [row] * self.pick([1, 1, 2])

    def stored_docs(self):
        for entity in ("incident", "request", "rule", "user", "comment"):
            for doc_index in range(120):
                legacy_fields = self.row(
                    estatus=["VIEJO", None, 3],
                    tiempos=[{"fec_inicio": self.pick(JSON_EDGE_CASES)}, "ayer"],
                )
                record = getattr(self, entity)("otra") | legacy_fields
                record["tags_config"] = self.pick([*TAG_LISTS, *RAW_TAG_INPUTS])
                body = self.body(record)
                if body and doc_index % 2:
                    body = body.replace('"subramo"', '"sub_ramo"')
                yield {"doc_key": f"doc-{doc_index}", "entity": entity, "body": body}

    def body(self, record):
        """Serialize the record to JSON, randomly injecting truncation or bad or duplicate fields."""
        text = self.json_text(record)
        return self.pick([text] * 12 + [text[:-1], self.pick(INVALID_JSON_OBJECTS)])

    def json_text(self, value):
        if isinstance(value, list):
            return f"[{', '.join(map(self.json_text, value))}]"
        if not isinstance(value, dict):
            return json.dumps(
                value,
                default=lambda dt: dt.isoformat(),
                ensure_ascii=self.pick([True, False]),
            )
        members = []
        for name, member in value.items():
            json_values = (
                [self.json_text(member)]
                if self.random.random() < (0.4 if member is None else 0.93)
                else []
            )
            if self.random.random() < 0.05:
                json_values.insert(
                    self.pick([0, 1]), json.dumps(self.pick(JSON_EDGE_CASES))
                )
            members += [
                f'"{self.pick([name] * 60 + [name.upper()])}": {text}'
                for text in json_values
            ]
        return "{" + ", ".join(members) + "}"


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> None:
    """Write a Parquet file of edge-case rows for each table to `output_dir`."""
    generator = RowGenerator(seed)
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(
            list(getattr(generator, name)()), to_arrow_schema(schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")


def write_empty_dataset(output_dir: Path) -> None:
    """Write an empty Parquet file for each table to `output_dir`."""
    for name, schema in TABLES.items():
        pq.write_table(
            to_arrow_schema(schema).empty_table(), output_dir / f"{name}.parquet"
        )
