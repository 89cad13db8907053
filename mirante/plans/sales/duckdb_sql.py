"""DuckDB SQL equivalents of the sales queries. Each constant is the uppercased name of its query function."""

_DATED_FACTS = """(
    SELECT *, year(DATE '2020-12-31' + sk_data)::INT AS ano, month(DATE '2020-12-31' + sk_data)::INT AS mes
    FROM fato_venda WHERE sk_data BETWEEN 1 AND 4017
)"""
_REVENUE = "sum(valor_venda)::DECIMAL(20,2)"
_UNITS = "sum(quantidade)::BIGINT"

STAR_BUILD = """
WITH sales AS (
    SELECT sk_produto, sk_cliente, sk_canal, l_orderkey, l_linenumber,
           (o_orderdate::DATE - (SELECT min(o_orderdate)::DATE FROM orders) + 1)::INT AS sk_data,
           try_cast(round(l_quantity) AS INT) AS quantidade,
           try_cast(l_extendedprice::VARCHAR AS DECIMAL(10,2)) AS valor_venda
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    JOIN (SELECT p_partkey, row_number() OVER (ORDER BY p_partkey) AS sk_produto FROM part) ON p_partkey = l_partkey
    JOIN (SELECT c_custkey, row_number() OVER (ORDER BY c_custkey) AS sk_cliente FROM customer) ON c_custkey = o_custkey
    JOIN (SELECT s_suppkey, row_number() OVER (ORDER BY s_suppkey) AS sk_canal FROM supplier) ON s_suppkey = l_suppkey
)
SELECT sk_produto, sk_cliente, sk_canal, sk_data, quantidade, valor_venda
FROM sales
WHERE sk_data IS NOT NULL AND quantidade IS NOT NULL AND valor_venda IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sk_produto, sk_cliente, sk_canal, sk_data
    ORDER BY l_orderkey, l_linenumber NULLS LAST, quantidade, valor_venda
) = 1
"""

FACT_LOAD = """
WITH keyed AS (
    SELECT carga_id,
           (SELECT max(sk_produto) FROM dim_produto p
            WHERE p.id_produto = v.id_produto AND data_inicio <= data_venda
              AND (data_fim IS NULL OR data_venda < data_fim)) AS sk_produto,
           (SELECT max(sk_cliente) FROM dim_cliente c WHERE c.id_cliente = v.id_cliente) AS sk_cliente,
           (SELECT max(sk_canal) FROM dim_canal c WHERE c.id_canal = v.id_canal) AS sk_canal,
           CASE WHEN data_venda BETWEEN DATE '2021-01-01' AND DATE '2031-12-31'
                THEN (data_venda - DATE '2020-12-31')::INT END AS sk_data,
           quantidade, valor_venda
    FROM venda_carga v
), checked AS (
    SELECT *, sk_produto IS NULL OR sk_cliente IS NULL OR sk_canal IS NULL OR sk_data IS NULL
              OR quantidade IS NULL OR valor_venda IS NULL AS incomplete
    FROM keyed
)
SELECT checked.* EXCLUDE (incomplete),
       CASE WHEN incomplete THEN 'rejected'
            WHEN f.quantidade IS NOT NULL OR row_number() OVER same_key > 1 THEN 'duplicate'
            ELSE 'inserted' END AS outcome
FROM checked LEFT JOIN fato_venda f USING (sk_produto, sk_cliente, sk_canal, sk_data)
WINDOW same_key AS (PARTITION BY incomplete, sk_produto, sk_cliente, sk_canal, sk_data ORDER BY carga_id)
"""

CATEGORY_YEAR_SUMMARY = f"""
SELECT categoria, ano, {_REVENUE} AS total_vendas, {_UNITS} AS total_quantidade
FROM {_DATED_FACTS} JOIN dim_produto USING (sk_produto)
GROUP BY ALL
"""

CALENDAR_SALES = """
WITH days AS (SELECT n::INT AS sk_data, DATE '2020-12-31' + n::INT AS data_completa FROM range(1, 4018) t(n))
SELECT sk_data, data_completa, day(data_completa)::INT AS dia, month(data_completa)::INT AS mes,
       year(data_completa)::INT AS ano, count(sk_produto) AS fact_rows
FROM days LEFT JOIN fato_venda USING (sk_data)
GROUP BY ALL
"""

CONSTRAINT_CHECKS = """
SELECT check_name, violations, violations = 0 AS passed
FROM (VALUES
    ('fk_produto', (SELECT count(*) FROM fato_venda ANTI JOIN dim_produto USING (sk_produto))),
    ('fk_cliente', (SELECT count(*) FROM fato_venda ANTI JOIN dim_cliente USING (sk_cliente))),
    ('fk_canal', (SELECT count(*) FROM fato_venda ANTI JOIN dim_canal USING (sk_canal))),
    ('fk_data', (SELECT count(*) FROM fato_venda WHERE sk_data NOT BETWEEN 1 AND 4017)),
    ('pk_fato', (SELECT count(*) FROM (
        SELECT 1 FROM fato_venda GROUP BY sk_produto, sk_cliente, sk_canal, sk_data HAVING count(*) > 1))),
    ('one_active_version', (SELECT count(id_produto) FROM (
        SELECT id_produto FROM dim_produto WHERE ativo GROUP BY id_produto HAVING count(*) > 1))),
    ('text_length',
        (SELECT count(*) FROM dim_produto WHERE greatest(length(nome), length(categoria)) > 255)
        + (SELECT count(*) FROM dim_canal WHERE greatest(length(nome), length(regiao), length(regiao_anterior)) > 255)
        + (SELECT count(*) FROM dim_cliente
           WHERE greatest(length(nome), length(tipo), length(cidade), length(pais)) > 255 OR length(estado) > 50))
) checks(check_name, violations)
"""

SALES_BY_PRODUCT_CHANNEL = f"""
SELECT p.nome AS nome_produto, c.nome AS nome_canal, {_REVENUE} AS total_vendas, {_UNITS} AS total_quantidade
FROM fato_venda JOIN dim_produto p USING (sk_produto) JOIN dim_canal c USING (sk_canal)
GROUP BY ALL
ORDER BY total_vendas DESC
"""

SALES_BY_CUSTOMER_PERIOD = f"""
SELECT nome AS nome_cliente, ano, mes, {_REVENUE} AS total_vendas, {_UNITS} AS total_quantidade
FROM {_DATED_FACTS} JOIN dim_cliente USING (sk_cliente)
GROUP BY ALL
"""

CUSTOMER_REPORTS = " UNION ALL ".join(
    f"""
    SELECT '{variant}' AS variant, categoria, p.nome AS nome_produto, ano, mes,
           {_REVENUE} AS total_valor_venda, {_UNITS} AS total_quantidade
    FROM {_DATED_FACTS} JOIN dim_produto p USING (sk_produto) JOIN dim_cliente c USING (sk_cliente)
    WHERE {condition}
    GROUP BY categoria, p.nome, ano, mes
    """
    for variant, condition in {
        "all": "true",
        "customer": "c.nome = 'Rede Truzavira Comércio'",
        "year": "ano = 2024",
        "both": "c.nome = 'Rede Truzavira Comércio' AND ano = 2024",
    }.items()
)

PRODUCT_TOTALS = f"""
SELECT nome AS produto, categoria, {_UNITS} AS total_unidades, {_REVENUE} AS receita_total,
       ((sign(sum(valor_venda)) * ((abs(sum(valor_venda)) * 200 + count(*))::HUGEINT // (2 * count(*))))::BIGINT
        * 0.01)::DECIMAL(12,2) AS ticket_medio
FROM fato_venda JOIN dim_produto USING (sk_produto)
WHERE ativo
GROUP BY nome, categoria
ORDER BY receita_total DESC
"""

MONTHLY_SALES = f"""
SELECT ano, mes, count(*) AS total_transacoes, {_UNITS} AS unidades_vendidas, {_REVENUE} AS receita
FROM {_DATED_FACTS}
GROUP BY ALL
ORDER BY ano, mes
"""

TOP_CUSTOMERS = f"""
SELECT row_number() OVER (ORDER BY sum(valor_venda) DESC, nome, cidade, estado)::INT AS rank_no,
       nome AS cliente, cidade, estado, count(*) AS total_compras, {_REVENUE} AS receita_total
FROM fato_venda JOIN dim_cliente USING (sk_cliente)
GROUP BY nome, cidade, estado
QUALIFY rank_no <= 10
"""

CURRENT_PRODUCTS = "SELECT * FROM dim_produto WHERE ativo"

PRODUCT_HISTORY = """
SELECT *, row_number() OVER (PARTITION BY id_produto ORDER BY data_inicio NULLS LAST, sk_produto)::INT AS versao
FROM dim_produto
"""
