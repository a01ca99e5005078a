"""Saved searches over the registers."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.functions.states import status_from_flag
from tallybook.operators import search
from tallybook.operators.incidents import build_work_queue
from tallybook.operators.joins import union_all
from tallybook.registers import INCIDENTS, REQUESTS, RULES, USERS, Register
from tallybook.scratch import materialize
from tallybook.sources.dataset import Dataset


class SavedSearches:
    """Named sets of arguments for a predicate builder in `operators.search`."""

    def __init__(
        self,
        register: Register,
        condition: Callable[..., Column],
        **searches: Mapping[str, str]
    ):
        self.register = register
        self._condition = condition
        self._searches = searches

    def run(self, data: Dataset) -> DataFrame:
        """Return one row per search and matching record."""
        return search.run_searches(data.read(self.register.table), self._conditions())

    def count(self, data: Dataset) -> DataFrame:
        """Return the number of matching records for each search."""
        counts_df = search.count_matches(
            data.read(self.register.table), self._conditions()
        )
        return counts_df.select(F.lit(self.register.entity).alias("entity"), "*")

    def _conditions(self) -> dict[str, Column]:
        return {
            name: self._condition(**kwargs) for name, kwargs in self._searches.items()
        }


INCIDENT_SEARCHES = SavedSearches(
    INCIDENTS,
    search.incident_search,
    accent={"text": "MIGRACIÓN", "linea_negocio": "Personas"},
    across={"text": "-01 rfc", "policy": "-120-"},
    literal={"text": "100%", "severidad": "ALTA", "status": "ATENDIDA"},
)
INCIDENT_FILTERS = SavedSearches(
    INCIDENTS,
    search.incident_filter,
    tag={"text": "#URGENTE", "severidad": "ALTA"},
    policy={"text": "rfc", "policy": "9999001"},
    plain={"status": "DETECTADA", "linea_negocio": "Daños"},
    across={"text": "-01 rfc"},
)
REQUEST_SEARCHES = SavedSearches(
    REQUESTS,
    search.request_search,
    across={"text": "CALIDAD #"},
    children={"parent": "PED-2022-001", "owner": search.ANY_OWNER},
    owner={"owner": "@guardia.calidad", "linea_negocio": "Personas"},
    waiting={"status": "SOLICITADO", "ramo": "VIDA"},
)
REQUEST_FILTERS = SavedSearches(
    REQUESTS,
    search.request_filter,
    text={"text": "MIGRACIÓN", "linea_negocio": "Personas"},
    parent={"parent": "ped-2023", "ramo": "VIDA"},
    owner={"owner": "GUARDIA", "status": "FINALIZADO"},
)
RULE_SEARCHES = SavedSearches(
    RULES,
    search.rule_search,
    active={"text": "FN_RFC", "status": "ACTIVO"},
    across={"text": "rango #", "status": "INACTIVO"},
    any_status={"severidad": "ALTA", "ramo": "VIDA", "status": "TODOS"},
)
RULE_FILTERS = SavedSearches(
    RULES,
    search.rule_filter,
    anywhere={"text": "AUDITORÍA", "linea_producto": "Personas"},
    key_name={"text": "severidad", "shown_status": "INACTIVO"},
    scope={"ramo": "VIDA", "severidad": "ALTA", "subramo": "R", "cve_producto": "v"},
)
USER_FILTERS = SavedSearches(
    USERS,
    search.user_filter,
    anywhere={"text": "DAÑOS", "shown_status": "ACTIVO"},
    team={"rol_jerarquico": "ANALISTA", "manager": "EL"},
    mixed={"linea_negocio": "Personas", "ramo": "AUTOS"},
    product={"subramo": "indiv", "cve_producto": "-2"},
)


def incident_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search incidents by free text across fields and by attributes, ranking most severe first."""
    display_columns = ("poliza_id_nk", "severidad", "status")
    matches_df = INCIDENT_SEARCHES.run(Dataset(spark, data_dir)).select(
        "search_name", "id_bitacora", *display_columns
    )
    return build_work_queue(materialize(matches_df), per=["search_name"]).select(
        "search_name", "id_bitacora", "pos", *display_columns
    )


def incident_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter incidents by text within a single field or tag, and by attributes."""
    return INCIDENT_FILTERS.run(Dataset(spark, data_dir)).select(
        "search_name", "id_bitacora", "poliza_id_nk", "severidad", "status"
    )


def request_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search requests by free text across fields, and by parent, owner, scope and status."""
    return REQUEST_SEARCHES.run(Dataset(spark, data_dir)).select(
        "search_name", "id_pedimento", "titulo", "id_responsable", "status"
    )


def request_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter requests by text in one field or tag, parent or owner substring, scope and status."""
    return REQUEST_FILTERS.run(Dataset(spark, data_dir)).select(
        "search_name", "id_pedimento", "id_pedimento_padre", "id_responsable", "status"
    )


def rule_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search rules by free text, severity, branch and stored status."""
    return RULE_SEARCHES.run(Dataset(spark, data_dir)).select(
        "search_name", "id_incidencia", "nombre_funcion", "severidad", "status"
    )


def rule_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter rules by text anywhere in the record, and by scope, severity and active flag."""
    return RULE_FILTERS.run(Dataset(spark, data_dir)).select(
        "search_name", "id_incidencia", "nombre_funcion", "severidad", _shown_status()
    )


def user_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter users by whole-record text match, role, manager, active flag and responsibilities."""
    return USER_FILTERS.run(Dataset(spark, data_dir)).select(
        "search_name", "id_usuario", "rol_jerarquico", "id_reporta_a", _shown_status()
    )


def match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records matching each saved filter, scanning each register once."""
    filter_sets = (INCIDENT_FILTERS, REQUEST_FILTERS, RULE_FILTERS, USER_FILTERS)
    return union_all(filters.count(Dataset(spark, data_dir)) for filters in filter_sets)


def _shown_status() -> Column:
    return status_from_flag(F.col("activo")).alias("shown_status")
