-- Market dimensions after adding the raw labels they lack: existing members kept, new labels
-- numbered from the dimension's maximum id in code-point order (harvest years as canonical integers).
WITH m AS (SELECT DISTINCT dimension, id, label FROM dimension_members),
cand AS (
SELECT 'categoria' AS dimension, categoria AS label FROM base_mercado_raw
UNION
SELECT 'cultura' AS dimension, cultura AS label FROM base_mercado_raw
UNION
SELECT 'safra' AS dimension, (CASE WHEN regexp_full_match(trim(safra), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra) AS INTEGER) END)::VARCHAR AS label FROM base_mercado_raw
UNION
SELECT 'safra_unificada' AS dimension, (CASE WHEN regexp_full_match(trim(safra_unificada), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra_unificada) AS INTEGER) END)::VARCHAR AS label FROM base_mercado_raw
UNION
SELECT 'regiao' AS dimension, regiao AS label FROM base_mercado_raw
UNION
SELECT 'segmento_agrupado' AS dimension, segmento_agrupado_distribuicao AS label FROM base_mercado_raw
UNION
SELECT 'subsegmento' AS dimension, subsegmento_distribuicao AS label FROM base_mercado_raw
UNION
SELECT 'segmento_biologicos' AS dimension, segmento_biologicos AS label FROM base_mercado_raw
UNION
SELECT 'tipo_producao' AS dimension, tipo_producao AS label FROM base_mercado_raw
UNION
SELECT 'curva_abc' AS dimension, curva_abc AS label FROM base_mercado_raw
UNION
SELECT 'grupo_quimico' AS dimension, grupo_quimico AS label FROM base_mercado_raw
UNION
SELECT 'alvo_grupo' AS dimension, alvo_grupo AS label FROM base_mercado_raw
UNION
SELECT 'alvo_principal' AS dimension, alvo_principal AS label FROM base_mercado_raw
UNION
SELECT 'alvo_cientifico' AS dimension, alvo_cientifico AS label FROM base_mercado_raw
UNION
SELECT 'local_compra_grupo' AS dimension, local_compra_grupo AS label FROM base_mercado_raw
UNION
SELECT 'epoca_decisao' AS dimension, epoca_decisao AS label FROM base_mercado_raw
UNION
SELECT 'epoca_compra' AS dimension, epoca_compra AS label FROM base_mercado_raw
UNION
SELECT 'faixa_idade' AS dimension, faixa_idade AS label FROM base_mercado_raw
UNION
SELECT 'tempo_experiencia' AS dimension, tempo_experiencia AS label FROM base_mercado_raw
UNION
SELECT 'genero' AS dimension, genero AS label FROM base_mercado_raw
UNION
SELECT 'faixa_area_cultura' AS dimension, faixa_area_cultura AS label FROM base_mercado_raw
UNION
SELECT 'formacao' AS dimension, formacao AS label FROM base_mercado_raw
UNION
SELECT 'faixa_area_grupo' AS dimension, faixa_area_grupo AS label FROM base_mercado_raw
UNION
SELECT 'sequencia' AS dimension, sequencia AS label FROM base_mercado_raw
),
new AS (SELECT dimension, label FROM cand WHERE label IS NOT NULL
  EXCEPT SELECT dimension, CASE WHEN dimension IN ('safra', 'safra_unificada') THEN (CASE WHEN regexp_full_match(trim(label), '[+-]?[0-9]+') THEN TRY_CAST(trim(label) AS INTEGER) END)::VARCHAR ELSE label END FROM m),
top AS (SELECT dimension, max(id) AS mx FROM m GROUP BY dimension)
SELECT dimension, id::INTEGER AS id, label, false AS is_new FROM m WHERE dimension IN ('categoria', 'cultura', 'safra', 'safra_unificada', 'regiao', 'segmento_agrupado', 'subsegmento', 'segmento_biologicos', 'tipo_producao', 'curva_abc', 'grupo_quimico', 'alvo_grupo', 'alvo_principal', 'alvo_cientifico', 'local_compra_grupo', 'epoca_decisao', 'epoca_compra', 'faixa_idade', 'tempo_experiencia', 'genero', 'faixa_area_cultura', 'formacao', 'faixa_area_grupo', 'sequencia')
UNION ALL
SELECT n.dimension, (coalesce(t.mx, 0) + row_number() OVER (PARTITION BY n.dimension ORDER BY n.label COLLATE "binary"))::INTEGER AS id, n.label, true AS is_new
FROM new n LEFT JOIN top t ON t.dimension = n.dimension
