"""Declarative definitions of the governance registers, used for all reads and writes."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from tallybook import schemas
from tallybook import vocabulary as codes
from tallybook.functions.documents import DocumentSchema


@dataclass(frozen=True)
class Register:
    """A table of records whose primary key is the first column of `schema`.

    Attributes:
        entity: Entity name used in calls and stored documents.
        table: Table name in a dataset or store.
        stamp: Last-modified timestamp column, set on every write.
        required: Required fields of a submitted record. The first must also be non-empty.
        submitted: Parsing rules for submitted records.
        archived: Parsing rules for documents from the legacy store, which have schema drift.
        never_null: Optional string fields that must not be explicitly null.
        read_only: Columns that submitted records cannot set.
        opened_at: Column that defaults to the call's timestamp if left blank on create.
        deleted_status: Status set by a soft delete, or None to leave the status unchanged.
        create_overwrites: Whether a create overwrites an existing record instead of being rejected.
        status_follows_flag: Whether records are created active and `status` mirrors `activo`.
    """

    entity: str
    table: str
    schema: StructType
    stamp: str
    required: tuple[str, ...]
    submitted: DocumentSchema = field(default_factory=DocumentSchema)
    archived: DocumentSchema = field(default_factory=DocumentSchema)
    never_null: tuple[str, ...] = ()
    read_only: tuple[str, ...] = ()
    opened_at: str | None = None
    deleted_status: str | None = None
    create_overwrites: bool = False
    status_follows_flag: bool = False

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return self.schema.names[0]


INCIDENTS = Register(
    entity="incident",
    table="incidents",
    schema=schemas.INCIDENT,
    stamp="fec_actualizacion",
    required=(
        "id_bitacora",
        "poliza_id_nk",
        "severidad",
        "descripcion_error",
        "valores",
    ),
    submitted=DocumentSchema(
        defaults={
            "status": codes.DETECTED,
            "fase_proceso": codes.VALIDATION_PHASE,
            "tags_config": [],
            "activo": True,
        }
    ),
    archived=DocumentSchema(
        defaults={"severidad": codes.LOW}, former_names={"status": "estatus"}
    ),
    never_null=("status",),
    opened_at="fec_deteccion",
    deleted_status=codes.CLOSED_MANUALLY,
)

REQUESTS = Register(
    entity="request",
    table="work_requests",
    schema=schemas.REQUEST,
    stamp="fec_status",
    required=("id_pedimento", "titulo"),
    submitted=DocumentSchema(
        defaults={
            "status": codes.REQUESTED,
            "usuarios_involucrados": [],
            "tags_pedimento": [],
            "activo": True,
        },
        default_text="",
    ),
    archived=DocumentSchema(
        defaults={"status": codes.REQUESTED},
        former_names={"status": "estatus", "fec_inicio": "tiempos.fec_inicio"},
        dates_may_have_times=True,
    ),
    deleted_status=codes.CANCELLED,
)

RULES = Register(
    entity="rule",
    table="quality_rules",
    schema=schemas.RULE,
    stamp="fec_status",
    required=("id_incidencia", "nombre_funcion", "severidad"),
    submitted=DocumentSchema(defaults={"activo": True}),
    archived=DocumentSchema(
        defaults={"status": codes.ACTIVE}, joined_lists=("tags_config",)
    ),
    read_only=("vigencia",),
    deleted_status=codes.INACTIVE,
    status_follows_flag=True,
)

USERS = Register(
    entity="user",
    table="staff_users",
    schema=schemas.USER,
    stamp="fec_status",
    required=("id_usuario", "nombre_completo"),
    submitted=DocumentSchema(
        defaults={
            "rol_jerarquico": "ANALISTA",
            "responsabilidades": [],
            "responsabilidades.linea_negocio": "General",
            "responsabilidades.ramo": "General",
            "responsabilidades.es_principal": False,
            "activo": True,
            "status": codes.ACTIVE,
        },
        default_text="",
    ),
    archived=DocumentSchema(
        defaults={"responsabilidades": []},
        former_names={"responsabilidades.subramo": "sub_ramo"},
    ),
    create_overwrites=True,
)

COMMENTS = Register(
    entity="comment",
    table="request_comments",
    schema=schemas.COMMENT,
    stamp="fec_hora",
    required=("id_pedimento", "id_usuario_emisor", "texto"),
)

# Comments are append-only; these four registers support create, update and delete.
EDITABLE_REGISTERS: Mapping[str, Register] = {
    register.entity: register for register in (INCIDENTS, REQUESTS, RULES, USERS)
}
