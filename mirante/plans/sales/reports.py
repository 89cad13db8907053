"""Sales reports.

Facts are pre-aggregated by surrogate key before dimension joins to avoid skew from high-volume customers or
products. Reports then group by name, which combines dimension versions and distinct members with the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    bool_or,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    month,
    when,
)

from mirante.functions.numbers import round_decimal
from mirante.operators.lookup import join_lookup
from mirante.operators.ranking import top_rows
from mirante.operators.sequence import with_row_number
from mirante.plans.sales.star import MEASURES, Star

PRODUCT_CHANNEL_VIEW = "sales_by_product_channel"
CUSTOMER_PERIOD_VIEW = "sales_by_customer_period"

# The year filter is expressed as a date key range so it can be pushed down to the fact table scan.
_CUSTOMER_REPORT = """
    CREATE OR REPLACE TEMPORARY FUNCTION
    customer_report(customer_name string DEFAULT NULL, report_year int DEFAULT NULL)
    RETURNS TABLE RETURN
    SELECT categoria, nome AS nome_produto, ano, mes,
           cast(sum(valor_venda) AS decimal(20,2)) AS total_valor_venda, sum(quantidade) AS total_quantidade
    FROM (
        SELECT sk_produto, ano, mes, sum(valor_venda) AS valor_venda, sum(quantidade) AS quantidade
        FROM customer_report_facts f
        SEMI JOIN customer_report_customers c
            ON f.sk_cliente = c.sk_cliente AND (customer_name IS NULL OR c.nome = customer_name)
        WHERE report_year IS NULL OR (
            sk_data >= datediff(make_date(report_year, 1, 1), DATE'{first_day}') + 1
            AND sk_data <= datediff(make_date(report_year, 12, 31), DATE'{first_day}') + 1
        )
        GROUP BY sk_produto, ano, mes
    )
    JOIN customer_report_products USING (sk_produto)
    GROUP BY categoria, nome, ano, mes
    ORDER BY categoria NULLS LAST, nome_produto NULLS LAST, ano, mes
"""


def _revenue() -> Column:
    return F.sum("valor_venda").cast("decimal(20,2)")


def _revenue_and_units() -> list[Column]:
    return [
        _revenue().alias("total_vendas"),
        F.sum("quantidade").alias("total_quantidade"),
    ]


def _aggregate_facts(facts: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum the measures by ``keys``, keeping their column names, and add the row count as ``sales``."""
    return facts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in MEASURES), count("*").alias("sales")
    )


def _get_dated_facts(star: Star) -> DataFrame:
    day = star.calendar.date_of("sk_data")
    return star.facts.where(star.calendar.has_key("sk_data")).withColumns(
        {"ano": F.year(day), "mes": month(day)}
    )


def sales_by_product_channel(star: Star) -> DataFrame:
    """Return revenue and units by product name and channel name."""
    return (
        _aggregate_facts(star.facts, "sk_produto", "sk_canal")
        .join(
            star.products.selectExpr("sk_produto", "nome AS nome_produto"), "sk_produto"
        )
        .join(star.channels.selectExpr("sk_canal", "nome AS nome_canal"), "sk_canal")
        .groupBy("nome_produto", "nome_canal")
        .agg(*_revenue_and_units())
    )


def sales_by_customer_period(star: Star) -> DataFrame:
    """Return revenue and units by customer name and month."""
    return (
        _aggregate_facts(_get_dated_facts(star), "sk_cliente", "ano", "mes")
        .join(
            star.customers.selectExpr("sk_cliente", "nome AS nome_cliente"),
            "sk_cliente",
        )
        .groupBy("nome_cliente", "ano", "mes")
        .agg(*_revenue_and_units())
    )


def register_views(star: Star) -> None:
    """Register the product-channel and customer-period totals as temporary views."""
    sales_by_product_channel(star).createOrReplaceTempView(PRODUCT_CHANNEL_VIEW)
    sales_by_customer_period(star).createOrReplaceTempView(CUSTOMER_PERIOD_VIEW)


def category_year_summary(star: Star, batch_id: int | None = None) -> DataFrame:
    """Aggregate facts by their product version's category and year; ``new_rows`` counts those from ``batch_id``."""
    is_new = lit(False) if batch_id is None else col("lote") == batch_id
    new_sales = when(col("is_new"), col("sales")).otherwise(0)
    return (
        _aggregate_facts(
            _get_dated_facts(star), "sk_produto", "ano", is_new.alias("is_new")
        )
        .join(star.products.select("sk_produto", "categoria"), "sk_produto")
        .groupBy("categoria", "ano")
        .agg(
            *_revenue_and_units(),
            F.sum("sales").alias("fact_rows"),
            F.sum(new_sales).alias("new_rows"),
        )
    )


def register_customer_report(star: Star) -> None:
    """Register the SQL table function ``customer_report(customer_name, report_year)``.

    It returns sales grouped and sorted by category, product and month. Both filters are optional.
    """
    _get_dated_facts(star).createOrReplaceTempView("customer_report_facts")
    star.products.createOrReplaceTempView("customer_report_products")
    star.customers.createOrReplaceTempView("customer_report_customers")
    star.facts.sparkSession.sql(_CUSTOMER_REPORT.format(first_day=star.calendar.start))


def customer_report(
    spark: SparkSession, customer_name: str | None = None, year: int | None = None
) -> DataFrame:
    """Query the table function registered by ``register_customer_report``."""
    return spark.sql(
        "SELECT * FROM customer_report(:name, :year)",
        args={"name": customer_name, "year": year},
    )


def customer_report_variants(star: Star, customer_name: str, year: int) -> DataFrame:
    """Build the report unfiltered and filtered by customer, year and both in one scan, labelled by ``variant``."""
    is_customer = col("is_customer")
    is_year = col("ano") == year
    customers = star.customers.groupBy("sk_cliente").agg(
        bool_or(col("nome") == customer_name).alias("is_customer")
    )
    facts = join_lookup(_get_dated_facts(star), customers, "sk_cliente", "inner")
    filters = {
        "all": lit(True),
        "customer": is_customer,
        "year": is_year,
        "both": is_customer & is_year,
    }
    variant = explode(
        array_compact(
            array(*(when(condition, name) for name, condition in filters.items()))
        )
    )
    return (
        _aggregate_facts(facts, "sk_produto", "ano", "mes", "is_customer")
        .join(
            star.products.selectExpr("sk_produto", "categoria", "nome AS nome_produto"),
            "sk_produto",
        )
        .withColumn("variant", variant)
        .groupBy("variant", "categoria", "nome_produto", "ano", "mes")
        .agg(
            _revenue().alias("total_valor_venda"),
            F.sum("quantidade").alias("total_quantidade"),
        )
    )


def product_totals(star: Star) -> DataFrame:
    """Return units, revenue and average sale value for the current product versions, highest revenue first."""
    current_products = get_current_products(star.products).selectExpr(
        "sk_produto", "nome AS produto", "categoria"
    )
    return (
        _aggregate_facts(star.facts, "sk_produto")
        .join(current_products, "sk_produto")
        .groupBy("produto", "categoria")
        .agg(
            F.sum("quantidade").alias("total_unidades"),
            _revenue().alias("receita_total"),
            round_decimal(F.sum("valor_venda") / F.sum("sales"), 2, precision=12).alias(
                "ticket_medio"
            ),
        )
        .orderBy(desc("receita_total"))
    )


def monthly_sales(star: Star) -> DataFrame:
    """Return transaction count, units and revenue by month."""
    return (
        _get_dated_facts(star)
        .groupBy("ano", "mes")
        .agg(
            count("*").alias("total_transacoes"),
            F.sum("quantidade").alias("unidades_vendidas"),
            _revenue().alias("receita"),
        )
        .orderBy("ano", "mes")
    )


def top_customers(star: Star, limit: int = 10) -> DataFrame:
    """Return the top customers by revenue, treating those with the same name, city and state as one customer."""
    group_keys = ["cliente", "cidade", "estado"]
    totals = (
        _aggregate_facts(star.facts, "sk_cliente")
        .join(star.customers.withColumnRenamed("nome", "cliente"), "sk_cliente")
        .groupBy(group_keys)
        .agg(F.sum("sales").alias("total_compras"), _revenue().alias("receita_total"))
    )
    return top_rows(
        totals, limit, [desc("receita_total"), *map(asc_nulls_last, group_keys)]
    )


def sales_per_day(dates: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the date dimension with the fact row count for each day."""
    counts = facts.groupBy("sk_data").agg(count("*").alias("fact_rows"))
    return dates.join(counts, "sk_data", "left").fillna({"fact_rows": 0})


def get_current_products(products: DataFrame) -> DataFrame:
    """Return the active product versions."""
    return products.where("ativo")


def product_history(products: DataFrame) -> DataFrame:
    """Add ``versao``, the version number within each product, ordered by start date with nulls last."""
    return with_row_number(
        products,
        ["id_produto"],
        [isnull("data_inicio"), "data_inicio", "sk_produto"],
        "versao",
    )


def flag_channel_region_changes(channels: DataFrame) -> DataFrame:
    """Add ``has_previous`` to flag channels whose region has changed."""
    return channels.withColumn("has_previous", isnotnull("regiao_anterior"))
