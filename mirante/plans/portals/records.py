"""Takes loosely named records from API responses and HTML tables, and maps them to one crime record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    element_at,
    get,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    nullifzero,
    regexp_extract,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    year,
    zip_with,
)

from mirante.functions.bodies import records_in
from mirante.functions.columns import decode, bind_once
from mirante.functions.numbers import extract_integer
from mirante.functions.text import trim
from mirante.operators.rows import evaluate_once, unnest

UNSPECIFIED = "Não especificado"

# The other names that portals give to each standard field.
FIELD_ALIASES = {
    "tipo_ocorrencia": (
        "tipo",
        "tipo de ocorrência",
        "tipo de crime",
        "ocorrência",
        "crime",
    ),
    "municipio": ("município", "cidade", "local"),
    "regiao": ("região", "area"),
    "quantidade": ("qtd", "total", "valor", "numero"),
    "ano": ("year",),
    "mes": ("mês", "month"),
    "periodo": ("período", "date"),
}
TEXT_FIELDS = ("tipo_ocorrencia", "municipio", "regiao", "periodo")
NUMBER_FIELDS = ("quantidade", "ano", "mes")
RECORD_KEY = ["fetch_id", "table_no", "row_no"]

IS_RECORD_SOURCE = "kind IN ('api', 'page')"
HAS_TABLE = "body RLIKE '(?i)<table'"

_STANDARD_NAMES = {
    alias: name for name, aliases in FIELD_ALIASES.items() for alias in aliases
}


def extract_records(downloads: DataFrame) -> DataFrame:
    """One row per record, with its ``fields`` as (name, value) pairs in written order; JSON has ``table_no`` 0."""
    bodies = downloads.where(
        f"{IS_RECORD_SOURCE} AND http_status = 200 AND (kind = 'api' OR {HAS_TABLE})"
    )
    records = inline(records_in("body", col("kind") == "api"))
    return bodies.select("fetch_id", "run_id", "portal", "kind", "fetched_at", records)


def explode_fields(records: DataFrame) -> DataFrame:
    """One row per field of each record."""
    return unnest(records, "fields", "field", "field_no").selectExpr(
        *RECORD_KEY,
        "field_no",
        "field.name AS field_name",
        "field.value AS field_value",
    )


def normalise(records: DataFrame) -> DataFrame:
    """Add the seven standard fields, ``dados_brutos`` with every field as JSON, and ``accepted``.

    Where several fields map to one name the last stands. A record without a quantity takes its first other number,
    else 1. It is accepted unless it has a quantity, year or month that is not a number.
    """
    names = transform(
        "fields.name", lambda name: coalesce(decode(name, _STANDARD_NAMES), name)
    )
    named = evaluate_once(records, names_last_first=reverse(names))
    typed = evaluate_once(
        named,
        quantidade=_parse_numeric_field(
            "quantidade", if_absent=coalesce(_first_fallback_number(), lit(1))
        ),
        ano=_parse_numeric_field("ano", if_absent=year("fetched_at")),
        month=_number(_get_field_value("mes")),
    )
    month_is_usable = isnotnull("month") | (
        coalesce(_get_field_value("mes"), lit("")) == ""
    )
    return typed.select(
        *records.columns,
        *(
            coalesce(_get_field_value(name), lit(UNSPECIFIED)).alias(name)
            for name in TEXT_FIELDS
        ),
        "quantidade",
        "ano",
        nullifzero("month").alias("mes"),
        _as_json(col("fields")).alias("dados_brutos"),
        (isnotnull("quantidade") & isnotnull("ano") & month_is_usable).alias(
            "accepted"
        ),
    )


def _last_field_index(name: Column | str) -> Column:
    """The index in ``fields`` of the last field that goes by ``name``; past the end if none does."""
    return size("fields") - array_position("names_last_first", name).cast("int")


def _get_field_value(name: str) -> Column:
    return get("fields", _last_field_index(name))["value"]


def _number(text: Column) -> Column:
    return extract_integer(trim(text), r"\A([+-]?[0-9]{1,9})(?:\.[0-9]+)?\z")


def _parse_numeric_field(name: str, if_absent: Column) -> Column:
    return when(
        array_contains("names_last_first", name), _number(_get_field_value(name))
    ).otherwise(if_absent)


def _first_fallback_number() -> Column:
    """The first number among the fields that stand, other than year and month."""

    def first_found(found: Column, place: Column) -> Column:
        name = element_at("names_last_first", -1 - place)
        number = _number(get("fields", place)["value"])
        stands = (
            number.isNotNull()
            & ~name.isin("ano", "mes")
            & (_last_field_index(name) == place)
        )
        return coalesce(found, when(stands, number))

    places = sequence(lit(0), size("fields") - 1)
    return aggregate(places, lit(None).cast("int"), first_found)


def _as_json(fields: Column) -> Column:
    """Fields as one JSON object; a name that comes again is followed by its position, so that no value is lost."""
    names = fields["name"]

    def distinct_names(by_name: Column) -> Column:
        """Sorting brings equal names together, so finding the repeats takes no search."""

        def renamed(entry: Column, at: Column) -> Column:
            name, place = entry["name"], entry["place"]
            is_repeat = get(by_name, at - 1)["name"] == name
            return struct(
                place,
                when(is_repeat, concat_ws(".", name, place + 1))
                .otherwise(name)
                .alias("name"),
            )

        return sort_array(transform(by_name, renamed))["name"]

    def member(name: Column, value: Column) -> Column:
        return regexp_extract(to_json(create_map(name, value)), r"(?s)\A\{(.*)\}\z", 1)

    placed = transform(
        names, lambda name, place: struct(name.alias("name"), place.alias("place"))
    )
    members = zip_with(
        bind_once(sort_array(placed), distinct_names), fields["value"], member
    )
    # A map refuses repeated keys, so only a record with distinct names can be written in one piece.
    member_by_member = concat(lit("{"), array_join(members, ","), lit("}"))
    has_distinct_names = size(array_distinct(names)) == size(fields)
    return when(has_distinct_names, to_json(map_from_entries(fields))).otherwise(
        member_by_member
    )
