-- Members suggested for raw labels that have no exact member but match one after
-- trimming and upper-casing both sides.
WITH m AS (SELECT DISTINCT dimension, id, label FROM dimension_members),
labels AS (
SELECT 'categoria' AS dimension, categoria AS raw_label FROM base_mercado_raw WHERE categoria IS NOT NULL
UNION ALL
SELECT 'cultura' AS dimension, cultura AS raw_label FROM base_mercado_raw WHERE cultura IS NOT NULL
UNION ALL
SELECT 'regiao' AS dimension, regiao AS raw_label FROM base_mercado_raw WHERE regiao IS NOT NULL
UNION ALL
SELECT 'segmento_agrupado' AS dimension, segmento_agrupado_distribuicao AS raw_label FROM base_mercado_raw WHERE segmento_agrupado_distribuicao IS NOT NULL
UNION ALL
SELECT 'subsegmento' AS dimension, subsegmento_distribuicao AS raw_label FROM base_mercado_raw WHERE subsegmento_distribuicao IS NOT NULL
UNION ALL
SELECT 'segmento_biologicos' AS dimension, segmento_biologicos AS raw_label FROM base_mercado_raw WHERE segmento_biologicos IS NOT NULL
UNION ALL
SELECT 'tipo_producao' AS dimension, tipo_producao AS raw_label FROM base_mercado_raw WHERE tipo_producao IS NOT NULL
UNION ALL
SELECT 'curva_abc' AS dimension, curva_abc AS raw_label FROM base_mercado_raw WHERE curva_abc IS NOT NULL
UNION ALL
SELECT 'grupo_quimico' AS dimension, grupo_quimico AS raw_label FROM base_mercado_raw WHERE grupo_quimico IS NOT NULL
UNION ALL
SELECT 'alvo_grupo' AS dimension, alvo_grupo AS raw_label FROM base_mercado_raw WHERE alvo_grupo IS NOT NULL
UNION ALL
SELECT 'alvo_principal' AS dimension, alvo_principal AS raw_label FROM base_mercado_raw WHERE alvo_principal IS NOT NULL
UNION ALL
SELECT 'alvo_cientifico' AS dimension, alvo_cientifico AS raw_label FROM base_mercado_raw WHERE alvo_cientifico IS NOT NULL
UNION ALL
SELECT 'local_compra_grupo' AS dimension, local_compra_grupo AS raw_label FROM base_mercado_raw WHERE local_compra_grupo IS NOT NULL
UNION ALL
SELECT 'epoca_decisao' AS dimension, epoca_decisao AS raw_label FROM base_mercado_raw WHERE epoca_decisao IS NOT NULL
UNION ALL
SELECT 'epoca_compra' AS dimension, epoca_compra AS raw_label FROM base_mercado_raw WHERE epoca_compra IS NOT NULL
UNION ALL
SELECT 'faixa_idade' AS dimension, faixa_idade AS raw_label FROM base_mercado_raw WHERE faixa_idade IS NOT NULL
UNION ALL
SELECT 'tempo_experiencia' AS dimension, tempo_experiencia AS raw_label FROM base_mercado_raw WHERE tempo_experiencia IS NOT NULL
UNION ALL
SELECT 'genero' AS dimension, genero AS raw_label FROM base_mercado_raw WHERE genero IS NOT NULL
UNION ALL
SELECT 'faixa_area_cultura' AS dimension, faixa_area_cultura AS raw_label FROM base_mercado_raw WHERE faixa_area_cultura IS NOT NULL
UNION ALL
SELECT 'formacao' AS dimension, formacao AS raw_label FROM base_mercado_raw WHERE formacao IS NOT NULL
UNION ALL
SELECT 'faixa_area_grupo' AS dimension, faixa_area_grupo AS raw_label FROM base_mercado_raw WHERE faixa_area_grupo IS NOT NULL
UNION ALL
SELECT 'sequencia' AS dimension, sequencia AS raw_label FROM base_mercado_raw WHERE sequencia IS NOT NULL
UNION ALL
SELECT 'categoria' AS dimension, categoria AS raw_label FROM local_compra_raw WHERE categoria IS NOT NULL
UNION ALL
SELECT 'cultura' AS dimension, cultura AS raw_label FROM local_compra_raw WHERE cultura IS NOT NULL
UNION ALL
SELECT 'segmento_agrupado' AS dimension, segmento_agrupado_distribuicao AS raw_label FROM local_compra_raw WHERE segmento_agrupado_distribuicao IS NOT NULL
UNION ALL
SELECT 'subsegmento' AS dimension, subsegmento_distribuicao AS raw_label FROM local_compra_raw WHERE subsegmento_distribuicao IS NOT NULL
UNION ALL
SELECT 'local_compra_grupo' AS dimension, local_compra_grupo AS raw_label FROM local_compra_raw WHERE local_compra_grupo IS NOT NULL
UNION ALL
SELECT 'curva_abc' AS dimension, curva_abc AS raw_label FROM local_compra_raw WHERE curva_abc IS NOT NULL
UNION ALL
SELECT 'tipo_producao' AS dimension, tipo_producao AS raw_label FROM local_compra_raw WHERE tipo_producao IS NOT NULL
UNION ALL
SELECT 'faixa_area_grupo' AS dimension, faixa_area_grupo AS raw_label FROM local_compra_raw WHERE faixa_area_grupo IS NOT NULL
UNION ALL
SELECT 'cultura' AS dimension, cultura AS raw_label FROM indicadores_raw WHERE cultura IS NOT NULL
UNION ALL
SELECT 'regiao' AS dimension, regiao AS raw_label FROM indicadores_raw WHERE regiao IS NOT NULL
UNION ALL
SELECT 'categoria' AS dimension, categoria AS raw_label FROM indicadores_raw WHERE categoria IS NOT NULL
UNION ALL
SELECT 'segmento_agrupado' AS dimension, segmento_agrupado_distribuicao AS raw_label FROM indicadores_raw WHERE segmento_agrupado_distribuicao IS NOT NULL
UNION ALL
SELECT 'subsegmento' AS dimension, subsegmento_distribuicao AS raw_label FROM indicadores_raw WHERE subsegmento_distribuicao IS NOT NULL
UNION ALL
SELECT 'curva_abc' AS dimension, curva_abc AS raw_label FROM indicadores_raw WHERE curva_abc IS NOT NULL
UNION ALL
SELECT 'tipo_producao' AS dimension, tipo_producao AS raw_label FROM indicadores_raw WHERE tipo_producao IS NOT NULL
UNION ALL
SELECT 'local_compra_grupo' AS dimension, local_compra_grupo AS raw_label FROM indicadores_raw WHERE local_compra_grupo IS NOT NULL
UNION ALL
SELECT 'faixa_area_grupo' AS dimension, faixa_area_grupo AS raw_label FROM indicadores_raw WHERE faixa_area_grupo IS NOT NULL
),
counted AS (SELECT dimension, raw_label, count(*) AS n_rows FROM labels GROUP BY ALL)
SELECT c.dimension, c.raw_label, m.id::INTEGER AS member_id, m.label AS member_label, c.n_rows
FROM counted c
JOIN m ON m.dimension = c.dimension AND upper(trim(m.label)) = upper(trim(c.raw_label))
WHERE NOT EXISTS (SELECT 1 FROM m e WHERE e.dimension = c.dimension AND e.label = c.raw_label)
