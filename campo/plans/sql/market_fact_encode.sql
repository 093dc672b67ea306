-- Market fact: raw market rows with 23 labels matched exactly to dimension members
-- (harvest years as integers), sequencia defaulting to id 93, municipality and measures parsed;
-- rows with a failing parse are left out.
WITH members AS (SELECT DISTINCT dimension, id, label FROM dimension_members),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(safra), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra) AS INTEGER) END AS k_safra,
    CASE WHEN regexp_full_match(trim(safra_unificada), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra_unificada) AS INTEGER) END AS k_safra_unificada,
    CASE WHEN regexp_full_match(trim(cod_ibge), '[+-]?[0-9]+') THEN TRY_CAST(trim(cod_ibge) AS INTEGER) END AS m_cod_ibge,
    CASE WHEN regexp_full_match(trim(replace(area, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(area, ',', '.')) AS DECIMAL(38,10)) END AS m_area,
    CASE WHEN regexp_full_match(trim(replace(volume, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(volume, ',', '.')) AS DECIMAL(38,10)) END AS m_volume,
    CASE WHEN regexp_full_match(trim(replace(valor_de_mercado_mi_rs, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(valor_de_mercado_mi_rs, ',', '.')) AS DECIMAL(38,10)) END AS m_valor_de_mercado_mi_rs,
    CASE WHEN regexp_full_match(trim(replace(valor_de_mercado_mi_usd, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(valor_de_mercado_mi_usd, ',', '.')) AS DECIMAL(38,10)) END AS m_valor_de_mercado_mi_usd
  FROM base_mercado_raw
),
ok AS (
  SELECT * FROM parsed WHERE NOT ((safra IS NOT NULL AND k_safra IS NULL)
    OR (safra_unificada IS NOT NULL AND k_safra_unificada IS NULL)
    OR (cod_ibge IS NOT NULL AND m_cod_ibge IS NULL)
    OR (area IS NOT NULL AND m_area IS NULL)
    OR (volume IS NOT NULL AND m_volume IS NULL)
    OR (valor_de_mercado_mi_rs IS NOT NULL AND m_valor_de_mercado_mi_rs IS NULL)
    OR (valor_de_mercado_mi_usd IS NOT NULL AND m_valor_de_mercado_mi_usd IS NULL))
)
SELECT
  d0.id::INTEGER AS categoria,
  d1.id::INTEGER AS cultura,
  d2.id::INTEGER AS safra,
  d3.id::INTEGER AS safra_unificada,
  p.m_cod_ibge::INTEGER AS cod_ibge,
  d4.id::INTEGER AS regiao,
  d5.id::INTEGER AS segmento_agrupado,
  d6.id::INTEGER AS subsegmento,
  d7.id::INTEGER AS segmento_biologicos,
  d8.id::INTEGER AS tipo_producao,
  d9.id::INTEGER AS curva_abc,
  d10.id::INTEGER AS grupo_quimico,
  d11.id::INTEGER AS alvo_grupo,
  d12.id::INTEGER AS alvo_principal,
  d13.id::INTEGER AS alvo_cientifico,
  d14.id::INTEGER AS local_compra_grupo,
  d15.id::INTEGER AS epoca_decisao,
  d16.id::INTEGER AS epoca_compra,
  d17.id::INTEGER AS faixa_idade,
  d18.id::INTEGER AS tempo_experiencia,
  d19.id::INTEGER AS genero,
  d20.id::INTEGER AS faixa_area_cultura,
  d21.id::INTEGER AS formacao,
  d22.id::INTEGER AS faixa_area_grupo,
  coalesce(d23.id, 93)::INTEGER AS sequencia,
  p.m_area::DECIMAL(38,10) AS area,
  p.m_volume::DECIMAL(38,10) AS volume,
  p.m_valor_de_mercado_mi_rs::DECIMAL(38,10) AS valor_de_mercado_mi_rs,
  p.m_valor_de_mercado_mi_usd::DECIMAL(38,10) AS valor_de_mercado_mi_usd
FROM ok p
  JOIN members d0 ON d0.dimension = 'categoria' AND d0.label = p.categoria
  JOIN members d1 ON d1.dimension = 'cultura' AND d1.label = p.cultura
  JOIN members d2 ON d2.dimension = 'safra' AND CASE WHEN regexp_full_match(trim(d2.label), '[+-]?[0-9]+') THEN TRY_CAST(trim(d2.label) AS INTEGER) END = p.k_safra
  JOIN members d3 ON d3.dimension = 'safra_unificada' AND CASE WHEN regexp_full_match(trim(d3.label), '[+-]?[0-9]+') THEN TRY_CAST(trim(d3.label) AS INTEGER) END = p.k_safra_unificada
  JOIN members d4 ON d4.dimension = 'regiao' AND d4.label = p.regiao
  JOIN members d5 ON d5.dimension = 'segmento_agrupado' AND d5.label = p.segmento_agrupado_distribuicao
  JOIN members d6 ON d6.dimension = 'subsegmento' AND d6.label = p.subsegmento_distribuicao
  JOIN members d7 ON d7.dimension = 'segmento_biologicos' AND d7.label = p.segmento_biologicos
  JOIN members d8 ON d8.dimension = 'tipo_producao' AND d8.label = p.tipo_producao
  JOIN members d9 ON d9.dimension = 'curva_abc' AND d9.label = p.curva_abc
  JOIN members d10 ON d10.dimension = 'grupo_quimico' AND d10.label = p.grupo_quimico
  JOIN members d11 ON d11.dimension = 'alvo_grupo' AND d11.label = p.alvo_grupo
  JOIN members d12 ON d12.dimension = 'alvo_principal' AND d12.label = p.alvo_principal
  JOIN members d13 ON d13.dimension = 'alvo_cientifico' AND d13.label = p.alvo_cientifico
  JOIN members d14 ON d14.dimension = 'local_compra_grupo' AND d14.label = p.local_compra_grupo
  JOIN members d15 ON d15.dimension = 'epoca_decisao' AND d15.label = p.epoca_decisao
  JOIN members d16 ON d16.dimension = 'epoca_compra' AND d16.label = p.epoca_compra
  JOIN members d17 ON d17.dimension = 'faixa_idade' AND d17.label = p.faixa_idade
  JOIN members d18 ON d18.dimension = 'tempo_experiencia' AND d18.label = p.tempo_experiencia
  JOIN members d19 ON d19.dimension = 'genero' AND d19.label = p.genero
  JOIN members d20 ON d20.dimension = 'faixa_area_cultura' AND d20.label = p.faixa_area_cultura
  JOIN members d21 ON d21.dimension = 'formacao' AND d21.label = p.formacao
  JOIN members d22 ON d22.dimension = 'faixa_area_grupo' AND d22.label = p.faixa_area_grupo
  LEFT JOIN members d23 ON d23.dimension = 'sequencia' AND d23.label = p.sequencia
