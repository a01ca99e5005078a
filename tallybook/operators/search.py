"""Search predicates for incidents, requests, rules and users.

Each `*_search` and `*_filter` function returns a condition for `DataFrame.where`. Its arguments are
ANDed, and missing or empty ones are ignored. Text is matched as a literal, case-insensitive
substring; everything else by equality. A `*_search` concatenates several fields, so a match may
span them, while a `*_filter` matches within individual fields. Inactive records are included by
default.
"""

import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallybook import schemas
from tallybook.functions.logic import all_of, any_of, matching_labels
from tallybook.functions.states import status_from_flag
from tallybook.functions.text import contains
from tallybook.vocabulary import ACTIVE, INACTIVE

# Wildcard value that matches any owner.
ANY_OWNER = "@yo"

Test = Callable[[str], Column]


def incident_search(
    text: str | None = None,
    *,
    policy: str | None = None,
    severidad: str | None = None,
    status: str | None = None,
    linea_negocio: str | None = None,
) -> Column:
    """Match `text` across id, policy, description and tags, and `policy` as a substring."""
    return _conditions(
        (severidad, _equals("severidad")),
        (status, _equals("status")),
        (linea_negocio, _equals("linea_negocio")),
        (policy, _contains_in_any("poliza_id_nk")),
        (
            text,
            _contains_in_concat(
                "id_bitacora", "poliza_id_nk", "descripcion_error", "tags_config"
            ),
        ),
    )


def incident_filter(text: str | None = None, **attributes: str | None) -> Column:
    """Match `text` within id, policy, description or a tag; `attributes` as in `incident_search`."""
    text_predicate = _contains_in_any(
        "id_bitacora", "poliza_id_nk", "descripcion_error", tags="tags_config"
    )
    return incident_search(**attributes) & _conditions((text, text_predicate))


def request_search(
    text: str | None = None,
    *,
    parent: str | None = None,
    owner: str | None = None,
    status: str | None = None,
    linea_negocio: str | None = None,
    ramo: str | None = None,
) -> Column:
    """Match `text` across id, title, owner and tags, and `parent` and `owner` exactly."""
    return _conditions(
        (parent, _equals("id_pedimento_padre")),
        (None if owner == ANY_OWNER else owner, _equals("id_responsable")),
        (status, _equals("status")),
        (linea_negocio, _equals("linea_negocio")),
        (ramo, _equals("ramo")),
        (
            text,
            _contains_in_concat(
                "id_pedimento", "titulo", "id_responsable", "tags_pedimento"
            ),
        ),
    )


def request_filter(
    text: str | None = None,
    *,
    parent: str | None = None,
    owner: str | None = None,
    **attributes: str | None,
) -> Column:
    """Like `request_search`, but match `text` within title, id or a tag; `parent` and `owner` by substring."""
    return request_search(**attributes) & _conditions(
        (parent, _contains_in_any("id_pedimento_padre")),
        (owner, _contains_in_any("id_responsable")),
        (text, _contains_in_any("titulo", "id_pedimento", tags="tags_pedimento")),
    )


def rule_search(
    text: str | None = None,
    *,
    severidad: str | None = None,
    ramo: str | None = None,
    status: str | None = None,
) -> Column:
    """Match `text` across id, check name and tags. An unknown `status` is ignored."""
    return _conditions(
        (severidad, _equals("severidad")),
        (ramo, _equals("ramo")),
        (status if status in (ACTIVE, INACTIVE) else None, _equals("status")),
        (text, _contains_in_concat("id_incidencia", "nombre_funcion", "tags_config")),
    )


def rule_filter(
    text: str | None = None,
    *,
    linea_producto: str | None = None,
    ramo: str | None = None,
    subramo: str | None = None,
    cve_producto: str | None = None,
    severidad: str | None = None,
    shown_status: str | None = None,
) -> Column:
    """Match `text` in the rule's JSON, sub-branch and product by substring, and status by `activo`."""
    return _conditions(
        (linea_producto, _equals("linea_producto")),
        (ramo, _equals("ramo")),
        (severidad, _equals("severidad")),
        (shown_status, _status_equals),
        (subramo, _contains_in_any("subramo")),
        (cve_producto, _contains_in_any("cve_producto")),
        (text, _contains_in_json(schemas.RULE)),
    )


def user_filter(
    text: str | None = None,
    *,
    rol_jerarquico: str | None = None,
    manager: str | None = None,
    shown_status: str | None = None,
    linea_negocio: str | None = None,
    ramo: str | None = None,
    subramo: str | None = None,
    cve_producto: str | None = None,
) -> Column:
    """Match `text` in the user's JSON, and `manager`, sub-branch and product by substring.

    Each of the four scope conditions must match a responsibility, but not necessarily the same one.
    """

    def any_responsibility(
        field: str, compare: Callable[[Column, str], Column]
    ) -> Test:
        return lambda value: F.exists(
            "responsabilidades",
            lambda responsibility: compare(responsibility[field], value),
        )

    return _conditions(
        (rol_jerarquico, _equals("rol_jerarquico")),
        (shown_status, _status_equals),
        (manager, _contains_in_any("id_reporta_a")),
        (linea_negocio, any_responsibility("linea_negocio", operator.eq)),
        (ramo, any_responsibility("ramo", operator.eq)),
        (subramo, any_responsibility("subramo", contains)),
        (cve_producto, any_responsibility("cve_producto", contains)),
        (text, _contains_in_json(schemas.USER)),
    )


def run_searches(df: DataFrame, searches: Mapping[str, Column]) -> DataFrame:
    """Return one row per search and matching record, labeled with `search_name`, in a single scan."""
    search_name = F.explode(matching_labels(searches)).alias("search_name")
    return df.where(any_of(searches.values())).select(search_name, "*")


def count_matches(df: DataFrame, searches: Mapping[str, Column]) -> DataFrame:
    """Return the `matched` and `total` record counts for each named search, in a single scan."""
    counts = [
        F.struct(
            F.lit(name).alias("search_name"), F.count_if(condition).alias("matched")
        )
        for name, condition in searches.items()
    ]
    return df.agg(F.array(*counts).alias("counts"), F.count("*").alias("total")).select(
        F.inline("counts"), "total"
    )


def _conditions(*criteria: tuple[str | None, Test]) -> Column:
    return all_of(predicate(value) for value, predicate in criteria if value)


def _equals(column: str) -> Test:
    return lambda value: F.col(column) == value


def _status_equals(value: str) -> Column:
    return status_from_flag(F.col("activo")) == value


def _contains_in_any(*columns: str, tags: str | None = None) -> Test:
    def predicate(substring: str) -> Column:
        column_match = any_of(contains(column, substring) for column in columns)
        return (
            column_match | F.exists(tags, lambda tag: contains(tag, substring))
            if tags
            else column_match
        )

    return predicate


def _contains_in_concat(*columns: str) -> Test:
    return lambda substring: contains(F.concat_ws(" ", *columns), substring)


def _contains_in_json(schema: StructType) -> Test:
    options = {"ignoreNullFields": "false"}
    return lambda substring: contains(
        F.to_json(F.struct(*schema.names), options), substring
    )
