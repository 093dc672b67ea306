-- Raw survey rows that occur two or more times (NULL equal to NULL), with their count.
SELECT 'base_mercado_raw' AS raw_table, [categoria, cultura, safra, safra_unificada, cod_ibge, regiao, segmento_agrupado_distribuicao, subsegmento_distribuicao, segmento_biologicos, tipo_producao, curva_abc, grupo_quimico, alvo_grupo, alvo_principal, alvo_cientifico, local_compra_grupo, epoca_decisao, epoca_compra, faixa_idade, tempo_experiencia, genero, faixa_area_cultura, formacao, faixa_area_grupo, sequencia, area, volume, valor_de_mercado_mi_rs, valor_de_mercado_mi_usd] AS row_values, count(*) AS n
FROM base_mercado_raw GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'local_compra_raw' AS raw_table, [categoria, cultura, safra, safra_unificada, cod_ibge, segmento_agrupado_distribuicao, subsegmento_distribuicao, local_compra_grupo, local_compra, curva_abc, tipo_producao, faixa_area_grupo, area, valor_de_mercado_mi_rs, idlocal_compra] AS row_values, count(*) AS n
FROM local_compra_raw GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'indicadores_raw' AS raw_table, [cultura, cod_ibge, regiao, safra, safra_unificada, categoria, segmento_agrupado_distribuicao, subsegmento_distribuicao, curva_abc, tipo_producao, local_compra_grupo, faixa_area_grupo, adocao_n, adocao, aplicacoes, produtos_mistura, custo_rs, area_cultivada_1000_ha, area_potencial_tratada_1000_ha, valor_de_mercado_mi_rs, dose_ha] AS row_values, count(*) AS n
FROM indicadores_raw GROUP BY ALL HAVING count(*) >= 2
