"""Explicit schemas for all tables. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a `StructType` of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


MANIFEST_LINE = record(
    source_file=TEXT, line_no=INT, arrived_at=TIMESTAMP, line_text=TEXT
)

LANDED_TABLE = record(period=TEXT, tabla=TEXT, read_error=TEXT)

TABLE_COUNT = record(period=TEXT, tabla=TEXT, copied=BIGINT, error=TEXT)

LANDED_ROW = record(
    period=TEXT,
    tabla=TEXT,
    load_no=INT,
    loaded_at=TIMESTAMP,
    record_id=BIGINT,
    poliza_id_nk=TEXT,
    rfc=TEXT,
    linea_negocio=TEXT,
    ramo=TEXT,
    subramo=TEXT,
    cve_producto=TEXT,
    moneda=TEXT,
    prima=DecimalType(14, 2),
    fec_inicio=DATE,
    fec_fin=DATE,
    nota=TEXT,
)

LEDGER = record(
    period=TEXT,
    database=TEXT,
    tabla=TEXT,
    unloaded=BIGINT,
    copied=BIGINT,
    estatus=TEXT,
    fecha_ejecucion=TIMESTAMP,
    run_id=TEXT,
    observaciones=TEXT,
)

LEDGER_SUBMISSION = StructType([StructField("submission_id", BIGINT), *LEDGER.fields])

INCIDENT = record(
    id_bitacora=TEXT,
    poliza_id_nk=TEXT,
    id_pedimento_ref=TEXT,
    fec_deteccion=TIMESTAMP,
    fec_actualizacion=TIMESTAMP,
    status=TEXT,
    usuario_atencion=TEXT,
    severidad=TEXT,
    linea_negocio=TEXT,
    ramo=TEXT,
    sub_ramo=TEXT,
    cve_producto=TEXT,
    fase_proceso=TEXT,
    descripcion_error=TEXT,
    valores=record(valor_incorrecto=TEXT, valor_sugerido=TEXT),
    tags_config=TEXT_ARRAY,
    activo=BOOLEAN,
)

REQUEST = record(
    id_pedimento=TEXT,
    id_pedimento_padre=TEXT,
    titulo=TEXT,
    id_responsable=TEXT,
    usuarios_involucrados=TEXT_ARRAY,
    status=TEXT,
    fec_inicio=DATE,
    fec_fin=DATE,
    fec_escala=DATE,
    linea_negocio=TEXT,
    ramo=TEXT,
    subramo=TEXT,
    cve_producto=TEXT,
    tags_pedimento=TEXT_ARRAY,
    activo=BOOLEAN,
    fec_status=TIMESTAMP,
)

COMMENT = record(
    id_comentario=TEXT,
    id_pedimento=TEXT,
    id_usuario_emisor=TEXT,
    texto=TEXT,
    fec_hora=TIMESTAMP,
)

RULE = record(
    id_incidencia=TEXT,
    nombre_funcion=TEXT,
    descripcion=TEXT,
    severidad=TEXT,
    linea_producto=TEXT,
    ramo=TEXT,
    subramo=TEXT,
    cve_producto=TEXT,
    tags_config=TEXT,
    status=TEXT,
    activo=BOOLEAN,
    fec_status=TIMESTAMP,
    vigencia=record(inicio=TIMESTAMP, fin=TIMESTAMP),
)

RESPONSIBILITY = record(
    linea_negocio=TEXT, ramo=TEXT, subramo=TEXT, cve_producto=TEXT, es_principal=BOOLEAN
)

USER = record(
    id_usuario=TEXT,
    nombre_completo=TEXT,
    correo_electronico=TEXT,
    id_reporta_a=TEXT,
    rol_jerarquico=TEXT,
    responsabilidades=ArrayType(RESPONSIBILITY),
    tags=TEXT,
    activo=BOOLEAN,
    status=TEXT,
    fec_status=TIMESTAMP,
)

REGISTER_CALL = record(
    call_id=BIGINT,
    received_at=TIMESTAMP,
    entity=TEXT,
    verb=TEXT,
    target_id=TEXT,
    body=TEXT,
)

STORED_DOC = record(doc_key=TEXT, entity=TEXT, body=TEXT)

TABLES = {
    "manifest_lines": MANIFEST_LINE,
    "landed_tables": LANDED_TABLE,
    "landed_rows": LANDED_ROW,
    "control_ledger": LEDGER,
    "ledger_submissions": LEDGER_SUBMISSION,
    "incidents": INCIDENT,
    "work_requests": REQUEST,
    "request_comments": COMMENT,
    "quality_rules": RULE,
    "staff_users": USER,
    "register_calls": REGISTER_CALL,
    "stored_docs": STORED_DOC,
}
