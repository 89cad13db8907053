"""DuckDB reference SQL for the crime queries. Each constant is named after its query function, in uppercase."""

_CRIMES_CTE = """
WITH categories(tabela, categoria, place) AS (
    VALUES ('roubo', 'Roubo', 1), ('furto', 'Furto', 2), ('mortes_violentas', 'Mortes Violentas', 3),
           ('homicidio', 'Homicídio', 4), ('violencia_domestica', 'Violência Doméstica', 5)
), crimes AS (
    SELECT * FROM crime_records JOIN categories USING (tabela)
), scoped AS (
    SELECT unnest([tabela, 'todas']) AS scope, * FROM crimes
)
"""
_TOTAL_CASES_EXPR = "sum(coalesce(quantidade, 0))::BIGINT"

LISTING = f"""{_CRIMES_CTE}
SELECT categoria, id, ano, CASE tabela WHEN 'violencia_domestica' THEN semestre END AS semestre, mes, municipio, regiao,
       CASE tabela WHEN 'roubo' THEN tipo END AS tipo_roubo,
       CASE tabela WHEN 'furto' THEN tipo END AS tipo_furto,
       CASE tabela WHEN 'mortes_violentas' THEN tipo END AS tipo_morte,
       CASE tabela WHEN 'homicidio' THEN tipo END AS tipo_homicidio,
       CASE tabela WHEN 'violencia_domestica' THEN tipo END AS tipo_violencia,
       CASE tabela WHEN 'violencia_domestica' THEN tipo_registro END AS tipo_registro,
       quantidade, fonte, data_coleta
FROM crimes
WHERE ano = 2024 AND regiao = 'Norte Alto'
ORDER BY categoria, ano DESC, mes DESC NULLS FIRST
"""

STATISTICS = f"""{_CRIMES_CTE}
SELECT scope, coalesce(sum(total), 0)::BIGINT AS total_ocorrencias,
       coalesce(sum(records), 0)::BIGINT AS total_registros, count(municipio) AS municipios_afetados,
       coalesce(avg(total) FILTER (municipio IS NOT NULL), 0) AS media_por_municipio
FROM (SELECT tabela AS scope FROM categories UNION ALL SELECT 'todas')
LEFT JOIN (SELECT scope, municipio, {_TOTAL_CASES_EXPR} AS total, count(*) AS records FROM scoped GROUP BY ALL) USING (scope)
GROUP BY scope
"""

BY_CATEGORY = f"{_CRIMES_CTE} SELECT categoria, {_TOTAL_CASES_EXPR} AS total FROM crimes GROUP BY ALL ORDER BY total DESC"

TOP_MUNICIPALITIES = f"""{_CRIMES_CTE}
SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY {_TOTAL_CASES_EXPR} DESC, municipio)::INT AS rank_no,
       municipio, {_TOTAL_CASES_EXPR} AS total, count(*) AS records
FROM scoped
WHERE municipio IS NOT NULL
GROUP BY scope, municipio
QUALIFY rank_no <= 15
"""

YEARLY_COMPARISON = f"""{_CRIMES_CTE}
SELECT ano, coalesce(categoria, 'Todas') AS categoria, {_TOTAL_CASES_EXPR} AS total
FROM crimes
GROUP BY GROUPING SETS ((ano, crimes.categoria), (ano))
"""

BY_TYPE = f"{_CRIMES_CTE} SELECT tipo, {_TOTAL_CASES_EXPR} AS total, count(*) AS records FROM crimes GROUP BY ALL"

BY_REGION = f"{_CRIMES_CTE} SELECT regiao, {_TOTAL_CASES_EXPR} AS total, count(*) AS records FROM crimes GROUP BY ALL"

FILTER_OPTIONS = f"""{_CRIMES_CTE}
SELECT 'municipios' AS filter_name, row_number() OVER (ORDER BY municipio)::INT AS option_no, municipio AS option_value
FROM crimes WHERE municipio IS NOT NULL GROUP BY municipio
UNION ALL
SELECT 'regioes', row_number() OVER (ORDER BY regiao)::INT, regiao FROM crimes WHERE regiao IS NOT NULL GROUP BY regiao
UNION ALL
SELECT 'anos', row_number() OVER (ORDER BY ano)::INT, ano::VARCHAR FROM crimes GROUP BY ano
UNION ALL
SELECT 'meses', n::INT, n::VARCHAR FROM range(1, 13) t(n) WHERE EXISTS (FROM crimes)
UNION ALL
SELECT 'categorias', place, categoria FROM categories WHERE EXISTS (FROM crimes)
"""

EXPORTED_REPORT = f"""{_CRIMES_CTE}
SELECT coalesce(tipo, '') AS tipo_ocorrencia, coalesce(municipio, '') AS municipio, coalesce(regiao, '') AS regiao,
       nullif(ano, 0) AS ano, nullif(mes, 0) AS mes, coalesce(quantidade, 0) AS quantidade
FROM crimes
"""

TABLE_INVENTORY = f"""{_CRIMES_CTE}
SELECT tabela, count(id) AS row_count,
       count(*) FILTER (length(municipio) > 200 OR length(tipo) > 200 OR length(regiao) > 100
                        OR length(tipo_registro) > 100 OR length(fonte) > 500) AS overlong_rows,
       if(count(id) > 0, 'ok', 'warning') AS status
FROM categories LEFT JOIN crime_records USING (tabela)
GROUP BY tabela
"""
