-- Indicator fact: 11 labels matched to dimension members, ten parsed measures with the
-- seed rules (SEMENTES rows get 1 applications and products per mix, and cultivated area as area).
WITH members AS (SELECT DISTINCT dimension, id, label FROM dimension_members),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(safra), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra) AS INTEGER) END AS k_safra,
    CASE WHEN regexp_full_match(trim(safra_unificada), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra_unificada) AS INTEGER) END AS k_safra_unificada,
    CASE WHEN regexp_full_match(trim(cod_ibge), '[+-]?[0-9]+') THEN TRY_CAST(trim(cod_ibge) AS INTEGER) END AS m_cod_ibge,
    CASE WHEN regexp_full_match(trim(replace(adocao_n, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(adocao_n, ',', '.')) AS DECIMAL(38,10)) END AS m_adocao_n,
    CASE WHEN regexp_full_match(trim(replace(adocao, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(adocao, ',', '.')) AS DECIMAL(38,10)) END AS m_adocao,
    CASE WHEN coalesce(categoria = 'SEMENTES', false) THEN 1::DECIMAL(38,10) ELSE CASE WHEN regexp_full_match(trim(replace(CASE WHEN aplicacoes <> ' ' THEN aplicacoes END, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(CASE WHEN aplicacoes <> ' ' THEN aplicacoes END, ',', '.')) AS DECIMAL(38,10)) END END AS m_aplicacoes,
    CASE WHEN coalesce(categoria = 'SEMENTES', false) THEN 1::DECIMAL(38,10) ELSE CASE WHEN regexp_full_match(trim(replace(CASE WHEN produtos_mistura <> ' ' THEN produtos_mistura END, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(CASE WHEN produtos_mistura <> ' ' THEN produtos_mistura END, ',', '.')) AS DECIMAL(38,10)) END END AS m_produtos_mistura,
    CASE WHEN regexp_full_match(trim(replace(CASE WHEN custo_rs <> ' ' THEN custo_rs END, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(CASE WHEN custo_rs <> ' ' THEN custo_rs END, ',', '.')) AS DECIMAL(38,10)) END AS m_custo_rs,
    CASE WHEN regexp_full_match(trim(replace(area_cultivada_1000_ha, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(area_cultivada_1000_ha, ',', '.')) AS DECIMAL(38,10)) END AS m_area_cultivada_1000_ha,
    CASE WHEN regexp_full_match(trim(replace(CASE WHEN area_potencial_tratada_1000_ha <> ' ' THEN area_potencial_tratada_1000_ha END, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(CASE WHEN area_potencial_tratada_1000_ha <> ' ' THEN area_potencial_tratada_1000_ha END, ',', '.')) AS DECIMAL(38,10)) END AS m_area_potencial_tratada_1000_ha,
    CASE WHEN regexp_full_match(trim(replace(valor_de_mercado_mi_rs, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(valor_de_mercado_mi_rs, ',', '.')) AS DECIMAL(38,10)) END AS m_valor_de_mercado_mi_rs,
    CASE WHEN regexp_full_match(trim(replace(CASE WHEN dose_ha <> ' ' THEN dose_ha END, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(CASE WHEN dose_ha <> ' ' THEN dose_ha END, ',', '.')) AS DECIMAL(38,10)) END AS m_dose_ha,
    CASE WHEN coalesce(categoria = 'SEMENTES', false) THEN m_area_cultivada_1000_ha ELSE m_area_potencial_tratada_1000_ha END AS m_area
  FROM indicadores_raw
),
ok AS (
  SELECT * FROM parsed WHERE NOT ((safra IS NOT NULL AND k_safra IS NULL)
    OR (safra_unificada IS NOT NULL AND k_safra_unificada IS NULL)
    OR (cod_ibge IS NOT NULL AND m_cod_ibge IS NULL)
    OR (adocao_n IS NOT NULL AND m_adocao_n IS NULL)
    OR (adocao IS NOT NULL AND m_adocao IS NULL)
    OR (NOT coalesce(categoria = 'SEMENTES', false) AND CASE WHEN aplicacoes <> ' ' THEN aplicacoes END IS NOT NULL AND m_aplicacoes IS NULL)
    OR (NOT coalesce(categoria = 'SEMENTES', false) AND CASE WHEN produtos_mistura <> ' ' THEN produtos_mistura END IS NOT NULL AND m_produtos_mistura IS NULL)
    OR (CASE WHEN custo_rs <> ' ' THEN custo_rs END IS NOT NULL AND m_custo_rs IS NULL)
    OR (area_cultivada_1000_ha IS NOT NULL AND m_area_cultivada_1000_ha IS NULL)
    OR (CASE WHEN area_potencial_tratada_1000_ha <> ' ' THEN area_potencial_tratada_1000_ha END IS NOT NULL AND m_area_potencial_tratada_1000_ha IS NULL)
    OR (valor_de_mercado_mi_rs IS NOT NULL AND m_valor_de_mercado_mi_rs IS NULL)
    OR (CASE WHEN dose_ha <> ' ' THEN dose_ha END IS NOT NULL AND m_dose_ha IS NULL))
)
SELECT
  d0.id::INTEGER AS cultura,
  p.m_cod_ibge::INTEGER AS cod_ibge,
  d1.id::INTEGER AS regiao,
  d2.id::INTEGER AS safra,
  d3.id::INTEGER AS safra_unificada,
  d4.id::INTEGER AS categoria,
  d5.id::INTEGER AS segmento_agrupado,
  d6.id::INTEGER AS subsegmento,
  d7.id::INTEGER AS curva_abc,
  d8.id::INTEGER AS tipo_producao,
  d9.id::INTEGER AS local_compra_grupo,
  d10.id::INTEGER AS faixa_area_grupo,
  p.m_adocao_n::DECIMAL(38,10) AS adocao_n,
  p.m_adocao::DECIMAL(38,10) AS adocao,
  p.m_aplicacoes::DECIMAL(38,10) AS aplicacoes,
  p.m_produtos_mistura::DECIMAL(38,10) AS produtos_mistura,
  p.m_custo_rs::DECIMAL(38,10) AS custo_rs,
  p.m_area_cultivada_1000_ha::DECIMAL(38,10) AS area_cultivada_1000_ha,
  p.m_area_potencial_tratada_1000_ha::DECIMAL(38,10) AS area_potencial_tratada_1000_ha,
  p.m_valor_de_mercado_mi_rs::DECIMAL(38,10) AS valor_de_mercado_mi_rs,
  p.m_dose_ha::DECIMAL(38,10) AS dose_ha,
  p.m_area::DECIMAL(38,10) AS area
FROM ok p
  JOIN members d0 ON d0.dimension = 'cultura' AND d0.label = p.cultura
  JOIN members d1 ON d1.dimension = 'regiao' AND d1.label = p.regiao
  JOIN members d2 ON d2.dimension = 'safra' AND CASE WHEN regexp_full_match(trim(d2.label), '[+-]?[0-9]+') THEN TRY_CAST(trim(d2.label) AS INTEGER) END = p.k_safra
  JOIN members d3 ON d3.dimension = 'safra_unificada' AND CASE WHEN regexp_full_match(trim(d3.label), '[+-]?[0-9]+') THEN TRY_CAST(trim(d3.label) AS INTEGER) END = p.k_safra_unificada
  JOIN members d4 ON d4.dimension = 'categoria' AND d4.label = p.categoria
  JOIN members d5 ON d5.dimension = 'segmento_agrupado' AND d5.label = p.segmento_agrupado_distribuicao
  JOIN members d6 ON d6.dimension = 'subsegmento' AND d6.label = p.subsegmento_distribuicao
  JOIN members d7 ON d7.dimension = 'curva_abc' AND d7.label = p.curva_abc
  JOIN members d8 ON d8.dimension = 'tipo_producao' AND d8.label = p.tipo_producao
  JOIN members d9 ON d9.dimension = 'local_compra_grupo' AND d9.label = p.local_compra_grupo
  JOIN members d10 ON d10.dimension = 'faixa_area_grupo' AND d10.label = p.faixa_area_grupo
