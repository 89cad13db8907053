"""Applies change requests to the product (SCD Type 2) and channel (SCD Type 3) dimensions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, min_by, when

from mirante.operators.lookup import join_lookup
from mirante.operators.ranking import number_rows, shuffle_before_sort
from mirante.operators.scd import get_scd2_changes, apply_scd3_changes
from mirante.plans.sales.star import CHANNELS, PRODUCTS
from mirante.sources.store import Store, Table


def change_products(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply SCD Type 2 ``changes`` to products: each effective change closes the active version and opens a new one.

    New versions get the next surrogate keys in request order. Historical versions are left unchanged.
    """
    requests = changes.select(
        "alteracao_id", "id_produto", "nome", "categoria", "data_efetiva"
    )
    effective = get_scd2_changes(
        products.where("ativo"),
        requests,
        "id_produto",
        "alteracao_id",
        ("nome", "categoria"),
        "data_efetiva",
    )
    effective = number_rows(
        shuffle_before_sort(effective), "sk_produto", ["alteracao_id"], after=products
    )
    new_versions = effective.withColumnsRenamed(
        {"data_efetiva": "data_inicio", "closed_on": "data_fim", "is_last": "ativo"}
    )

    first_changes = effective.groupBy("id_produto").agg(
        count("*").alias("changes"),
        min_by("data_efetiva", "alteracao_id").alias("changed_on"),
    )
    should_close = col("ativo") & isnotnull("changes")
    existing_versions = join_lookup(products, first_changes, "id_produto").withColumns(
        {
            "data_fim": when(should_close, col("changed_on")).otherwise(
                col("data_fim")
            ),
            "ativo": when(should_close, False).otherwise(col("ativo")),
        }
    )
    return existing_versions.select(products.columns).unionByName(
        new_versions.select(products.columns)
    )


def change_channels(channels: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply SCD Type 3 ``changes`` to channels, keeping the previous region in ``regiao_anterior``."""
    return apply_scd3_changes(
        channels, changes, "id_canal", "alteracao_id", "regiao", "regiao_anterior"
    )


_DIMENSIONS: dict[str, tuple[Table, Callable[[DataFrame, DataFrame], DataFrame]]] = {
    "produto": (PRODUCTS, change_products),
    "canal": (CHANNELS, change_channels),
}


def apply_changes(store: Store, changes: DataFrame) -> None:
    """Apply unprocessed change requests to the dimensions in ``store``.

    Each dimension's high-water mark (the last change id applied) is published atomically with its new rows, so
    readers never see a partial batch and a restart skips changes that were already applied.
    """
    dimension = col("dimensao")
    change_id = col("alteracao_id")
    watermarks = store.progress.get("last_change", {})
    existing_dims = [name for name, (table, _) in _DIMENSIONS.items() if table in store]
    max_ids = dict(
        changes.where(dimension.isin(existing_dims))
        .groupBy(dimension)
        .agg(F.max(change_id))
        .collect()
    )
    new_watermarks = {
        name: max_id
        for name, max_id in max_ids.items()
        if name not in watermarks or max_id > watermarks[name]
    }

    updated = {}
    for name, max_id in new_watermarks.items():
        table, apply_scd = _DIMENSIONS[name]
        pending = changes.where((dimension == name) & (change_id <= max_id))
        if name in watermarks:
            pending = pending.where(change_id > watermarks[name])
        updated[table] = apply_scd(store.read(table), pending)
    if updated:
        store.publish(
            replace=updated, progress={"last_change": watermarks | new_watermarks}
        )
