"""Referential integrity checks for foreign keys, which the registers do not enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.text import is_filled
from tallybook.operators.joins import union_all


def find_dangling_references(
    incidents: DataFrame,
    requests: DataFrame,
    comments: DataFrame,
    users: DataFrame,
    landed_rows: DataFrame,
) -> DataFrame:
    """Return each `missing_id` per `link` type, with its reference count and first referencing record.

    References are aggregated before the anti join, so a heavily referenced id is looked up once.
    """
    as_array = F.array
    links_df = union_all(
        [
            _links(
                incidents,
                "id_bitacora",
                incident_request=("request", as_array("id_pedimento_ref")),
                incident_owner=("user", as_array("usuario_atencion")),
                incident_policy=("policy", as_array("poliza_id_nk")),
            ),
            _links(
                requests,
                "id_pedimento",
                request_parent=("request", as_array("id_pedimento_padre")),
                request_owner=("user", as_array("id_responsable")),
                request_participant=("user", F.array_distinct("usuarios_involucrados")),
            ),
            _links(
                comments,
                "id_comentario",
                comment_request=("request", as_array("id_pedimento")),
                comment_author=("user", as_array("id_usuario_emisor")),
            ),
            _links(
                users, "id_usuario", user_manager=("user", as_array("id_reporta_a"))
            ),
        ]
    )
    ids_by_target = {
        "request": requests.select("id_pedimento"),
        "user": users.select("id_usuario"),
        "policy": landed_rows.select("poliza_id_nk").distinct(),
    }
    existing_ids_df = union_all(
        ids_df.toDF("id").withColumn("target", F.lit(target))
        for target, ids_df in ids_by_target.items()
    )
    return (
        links_df.where(is_filled("id"))
        .groupBy("link", "target", "id")
        .agg(F.count("*").alias("records"), F.min("record").alias("first_record"))
        .join(existing_ids_df, ["target", "id"], "left_anti")
        .select("link", F.col("id").alias("missing_id"), "records", "first_record")
    )


def _links(df: DataFrame, key_col: str, **links: tuple[str, Column]) -> DataFrame:
    """Explode foreign keys into one row per record, link name and referenced id."""
    link_structs = [
        F.struct(
            F.lit(name).alias("link"), F.lit(target).alias("target"), ids.alias("ids")
        )
        for name, (target, ids) in links.items()
    ]
    return df.select(
        F.col(key_col).alias("record"), F.inline(F.array(*link_structs))
    ).select("record", "link", "target", F.explode("ids").alias("id"))
