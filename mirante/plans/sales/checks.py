"""Data quality checks for the warehouse's key and length constraints, which Parquet does not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, length, lit

from mirante.functions.columns import any_of
from mirante.operators.lookup import join_lookup
from mirante.operators.quality import ColumnRule, QualitySuite, find_duplicate_keys
from mirante.operators.rows import union_all
from mirante.plans.sales.star import FACT_KEY, FACTS, PRODUCTS, Star

DEFAULT_TEXT_LIMIT = 255
TEXT_LIMIT_OVERRIDES = {"estado": 50}


def build_constraint_suite(star: Star) -> QualitySuite:
    """Build checks for foreign keys, the fact table's primary key, one active version per product, and text lengths."""
    dimensions = {
        "produto": star.products,
        "cliente": star.customers,
        "canal": star.channels,
    }
    # Check all foreign keys in a single pass over the fact table.
    facts, fk_rules = star.facts, []
    for name, dimension in dimensions.items():
        key, match_column = f"sk_{name}", f"has_{name}"
        facts = join_lookup(
            facts, dimension.select(key, lit(True).alias(match_column)).distinct(), key
        )
        fk_rules.append(ColumnRule(match_column, f"fk_{name}", isnull))
    fk_rules.append(
        ColumnRule("sk_data", "fk_data", lambda key: ~star.calendar.has_key(key))
    )
    active = star.products.where("ativo AND id_produto IS NOT NULL")
    return (
        QualitySuite()
        .columns(FACTS.name, facts, fk_rules)
        .expect_none(
            FACTS.name,
            ", ".join(FACT_KEY),
            "pk_fato",
            find_duplicate_keys(star.facts, FACT_KEY),
        )
        .expect_none(
            PRODUCTS.name,
            "id_produto",
            "one_active_version",
            find_duplicate_keys(active, ["id_produto"]),
        )
        .expect_none(
            "dimensions",
            "*",
            "text_length",
            union_all(map(_find_length_violations, dimensions.values())),
        )
    )


def _find_length_violations(dimension: DataFrame) -> DataFrame:
    string_columns = [name for name, dtype in dimension.dtypes if dtype == "string"]
    return dimension.where(
        any_of(
            length(name) > TEXT_LIMIT_OVERRIDES.get(name, DEFAULT_TEXT_LIMIT)
            for name in string_columns
        )
    )
