"""Flattened table views: typed views for analysis and all-string views for CSV export."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook import schemas
from tallybook.functions.states import status_from_flag
from tallybook.functions.text import join_list, null_to_empty, split_tags
from tallybook.functions.times import format_iso_seconds, format_minutes
from tallybook.operators.incidents import age_in_days


def flatten_incidents(incidents: DataFrame) -> DataFrame:
    """Flatten the `valores` struct into two columns and the tags into a delimited string."""
    return _flatten(
        incidents,
        valores=[F.col("valores.valor_incorrecto"), F.col("valores.valor_sugerido")],
        tags_config=[join_list("tags_config", "|").alias("tags")],
    )


def flatten_requests(requests: DataFrame) -> DataFrame:
    """Flatten the participant and tag arrays into delimited strings."""
    return _flatten(
        requests,
        usuarios_involucrados=[
            join_list("usuarios_involucrados", "|").alias("participants")
        ],
        tags_pedimento=[join_list("tags_pedimento", "|").alias("tags")],
    )


def flatten_rules(rules: DataFrame) -> DataFrame:
    """Flatten the validity period into start and end columns."""
    validity_cols = [
        F.col("vigencia")[bound].alias(f"vigencia_{bound}")
        for bound in ("inicio", "fin")
    ]
    return _flatten(rules, vigencia=validity_cols)


def flatten_users(users: DataFrame) -> DataFrame:
    """Flatten the responsibilities into a delimited string."""
    return _flatten(
        users,
        responsabilidades=[
            format_responsibilities("responsabilidades").alias("duties")
        ],
    )


def format_responsibilities(responsibilities: Column | str) -> Column:
    """Join responsibilities with '|' and their fields with '/', writing '?' for null fields."""

    def format_responsibility(responsibility: Column) -> Column:
        fields = [
            responsibility[name].cast("string") for name in schemas.RESPONSIBILITY.names
        ]
        return F.array_join(F.array(*fields), "/", null_replacement="?")

    return F.array_join(
        F.transform(F.array_compact(responsibilities), format_responsibility), "|"
    )


def normalize_tags(df: DataFrame, key: str, column: str) -> DataFrame:
    """Clean and count each record's manually entered, comma-separated tags."""
    return df.select(key, split_tags(column).alias("cleaned")).select(
        F.col(key).alias("record_key"),
        F.size("cleaned").alias("tag_count"),
        F.array_join("cleaned", ", ").alias("tags"),
    )


def build_incident_export(incidents: DataFrame, as_of: datetime) -> DataFrame:
    """Select the incident export columns, including each incident's age in days."""
    return _select_export_columns(
        incidents,
        id_bitacora="id_bitacora",
        poliza_nk="poliza_id_nk",
        severidad="severidad",
        status="status",
        fec_status=format_minutes(F.col("fec_actualizacion")),
        antiguedad=age_in_days(as_of).cast("string"),
        linea="linea_negocio",
        ramo="ramo",
        subramo="sub_ramo",
        producto="cve_producto",
        fase="fase_proceso",
        valor_incorrecto="valores.valor_incorrecto",
        valor_sugerido="valores.valor_sugerido",
        descripcion="descripcion_error",
        tags=join_list("tags_config", "|"),
    )


def build_request_export(requests: DataFrame) -> DataFrame:
    """Select the work request export columns."""
    return _select_export_columns(
        requests,
        id="id_pedimento",
        titulo="titulo",
        padre="id_pedimento_padre",
        responsable="id_responsable",
        status="status",
        fec_inicio=F.col("fec_inicio").cast("string"),
        fec_fin=F.col("fec_fin").cast("string"),
        linea="linea_negocio",
        ramo="ramo",
        producto="cve_producto",
        involucrados=join_list("usuarios_involucrados", ";"),
        tags=join_list("tags_pedimento", "|"),
    )


def build_rule_export(rules: DataFrame) -> DataFrame:
    """Select the rule export columns. Status is derived from `activo`, not the stored status."""
    return _select_export_columns(
        rules,
        id="id_incidencia",
        funcion="nombre_funcion",
        descripcion="descripcion",
        severidad="severidad",
        linea="linea_producto",
        ramo="ramo",
        subramo="subramo",
        producto="cve_producto",
        tags="tags_config",
        status=status_from_flag(F.col("activo")),
        fecha_actualizacion=format_iso_seconds(F.col("fec_status")),
    )


def build_user_export(users: DataFrame) -> DataFrame:
    """Select the user export columns. Status is derived from `activo`, not the stored status."""

    def format_label(responsibility: Column) -> Column:
        return F.format_string(
            "[%s-%s]",
            null_to_empty(responsibility["linea_negocio"]),
            null_to_empty(responsibility["ramo"]),
        )

    return _select_export_columns(
        users,
        id_usuario="id_usuario",
        nombre="nombre_completo",
        email="correo_electronico",
        rol="rol_jerarquico",
        reporta_a="id_reporta_a",
        lineas_asignadas=F.array_join(
            F.transform(F.array_compact("responsabilidades"), format_label), "; "
        ),
        status=status_from_flag(F.col("activo")),
    )


def _flatten(df: DataFrame, **replacements: list[Column]) -> DataFrame:
    return df.select(
        *[column for name in df.columns for column in replacements.get(name, [name])]
    )


def _select_export_columns(df: DataFrame, **columns: Column | str) -> DataFrame:
    return df.select(
        *[null_to_empty(column).alias(name) for name, column in columns.items()]
    )
