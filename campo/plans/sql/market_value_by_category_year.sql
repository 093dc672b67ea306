-- Total market value and fact rows per (categoria, safra) of the purchase-place fact.
WITH members AS (SELECT DISTINCT dimension, id, label FROM dimension_members),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(safra), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra) AS INTEGER) END AS k_safra,
    CASE WHEN regexp_full_match(trim(safra_unificada), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra_unificada) AS INTEGER) END AS k_safra_unificada,
    CASE WHEN regexp_full_match(trim(cod_ibge), '[+-]?[0-9]+') THEN TRY_CAST(trim(cod_ibge) AS INTEGER) END AS m_cod_ibge,
    CASE WHEN regexp_full_match(trim(idlocal_compra), '[+-]?[0-9]+') THEN TRY_CAST(trim(idlocal_compra) AS INTEGER) END AS m_local_compra,
    CASE WHEN regexp_full_match(trim(replace(area, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(area, ',', '.')) AS DECIMAL(38,10)) END AS m_area,
    CASE WHEN regexp_full_match(trim(replace(valor_de_mercado_mi_rs, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(valor_de_mercado_mi_rs, ',', '.')) AS DECIMAL(38,10)) END AS m_valor_de_mercado_mi_rs
  FROM local_compra_raw
),
ok AS (
  SELECT * FROM parsed WHERE NOT ((safra IS NOT NULL AND k_safra IS NULL)
    OR (safra_unificada IS NOT NULL AND k_safra_unificada IS NULL)
    OR (cod_ibge IS NOT NULL AND m_cod_ibge IS NULL)
    OR (idlocal_compra IS NOT NULL AND m_local_compra IS NULL)
    OR (area IS NOT NULL AND m_area IS NULL)
    OR (valor_de_mercado_mi_rs IS NOT NULL AND m_valor_de_mercado_mi_rs IS NULL))
),
fact AS (
SELECT
  d0.id::INTEGER AS categoria,
  d1.id::INTEGER AS cultura,
  d2.id::INTEGER AS safra,
  d3.id::INTEGER AS safra_unificada,
  p.m_cod_ibge::INTEGER AS cod_ibge,
  d4.id::INTEGER AS segmento_agrupado,
  d5.id::INTEGER AS subsegmento,
  d6.id::INTEGER AS local_compra_grupo,
  p.m_local_compra::INTEGER AS local_compra,
  d7.id::INTEGER AS curva_abc,
  d8.id::INTEGER AS tipo_producao,
  d9.id::INTEGER AS faixa_area_grupo,
  p.m_area::DECIMAL(38,10) AS area,
  p.m_valor_de_mercado_mi_rs::DECIMAL(38,10) AS valor_de_mercado_mi_rs
FROM ok p
  JOIN members d0 ON d0.dimension = 'categoria' AND d0.label = p.categoria
  JOIN members d1 ON d1.dimension = 'cultura' AND d1.label = p.cultura
  JOIN members d2 ON d2.dimension = 'safra' AND CASE WHEN regexp_full_match(trim(d2.label), '[+-]?[0-9]+') THEN TRY_CAST(trim(d2.label) AS INTEGER) END = p.k_safra
  JOIN members d3 ON d3.dimension = 'safra_unificada' AND CASE WHEN regexp_full_match(trim(d3.label), '[+-]?[0-9]+') THEN TRY_CAST(trim(d3.label) AS INTEGER) END = p.k_safra_unificada
  JOIN members d4 ON d4.dimension = 'segmento_agrupado' AND d4.label = p.segmento_agrupado_distribuicao
  JOIN members d5 ON d5.dimension = 'subsegmento' AND d5.label = p.subsegmento_distribuicao
  JOIN members d6 ON d6.dimension = 'local_compra_grupo' AND d6.label = p.local_compra_grupo
  JOIN members d7 ON d7.dimension = 'curva_abc' AND d7.label = p.curva_abc
  JOIN members d8 ON d8.dimension = 'tipo_producao' AND d8.label = p.tipo_producao
  JOIN members d9 ON d9.dimension = 'faixa_area_grupo' AND d9.label = p.faixa_area_grupo
)
SELECT categoria, safra, sum(valor_de_mercado_mi_rs)::DECIMAL(38,10) AS total_value_mi_rs, count(*) AS n_rows
FROM fact GROUP BY categoria, safra
