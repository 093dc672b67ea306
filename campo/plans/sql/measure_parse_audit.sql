-- Per raw table and measure column: NULL, single-space, parseable and unparseable values.
SELECT 'base_mercado_raw' AS raw_table, 'area' AS column_name, count(*) FILTER (area IS NULL) AS n_null, count(*) FILTER (area = ' ') AS n_blank, count(*) FILTER (area <> ' ' AND regexp_full_match(trim(replace(area, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed, count(*) FILTER (area <> ' ' AND NOT regexp_full_match(trim(replace(area, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_failed FROM base_mercado_raw
UNION ALL
SELECT 'base_mercado_raw' AS raw_table, 'volume' AS column_name, count(*) FILTER (volume IS NULL) AS n_null, count(*) FILTER (volume = ' ') AS n_blank, count(*) FILTER (volume <> ' ' AND regexp_full_match(trim(replace(volume, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed, count(*) FILTER (volume <> ' ' AND NOT regexp_full_match(trim(replace(volume, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_failed FROM base_mercado_raw
UNION ALL
SELECT 'base_mercado_raw' AS raw_table, 'valor_de_mercado_mi_rs' AS column_name, count(*) FILTER (valor_de_mercado_mi_rs IS NULL) AS n_null, count(*) FILTER (valor_de_mercado_mi_rs = ' ') AS n_blank, count(*) FILTER (valor_de_mercado_mi_rs <> ' ' AND regexp_full_match(trim(replace(valor_de_mercado_mi_rs, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed, count(*) FILTER (valor_de_mercado_mi_rs <> ' ' AND NOT regexp_full_match(trim(replace(valor_de_mercado_mi_rs, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_failed FROM base_mercado_raw
UNION ALL
SELECT 'base_mercado_raw' AS raw_table, 'valor_de_mercado_mi_usd' AS column_name, count(*) FILTER (valor_de_mercado_mi_usd IS NULL) AS n_null, count(*) FILTER (valor_de_mercado_mi_usd = ' ') AS n_blank, count(*) FILTER (valor_de_mercado_mi_usd <> ' ' AND regexp_full_match(trim(replace(valor_de_mercado_mi_usd, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed, count(*) FILTER (valor_de_mercado_mi_usd <> ' ' AND NOT regexp_full_match(trim(replace(valor_de_mercado_mi_usd, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_failed FROM base_mercado_raw
UNION ALL
SELECT 'local_compra_raw' AS raw_table, 'area' AS column_name, count(*) FILTER (area IS NULL) AS n_null, count(*) FILTER (area = ' ') AS n_blank, count(*) FILTER (area <> ' ' AND regexp_full_match(trim(replace(area, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed, count(*) FILTER (area <> ' ' AND NOT regexp_full_match(trim(replace(area, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_failed FROM local_compra_raw
UNION ALL
SELECT 'local_compra_raw' AS raw_table, 'valor_de_mercado_mi_rs' AS column_name, count(*) FILTER (valor_de_mercado_mi_rs IS NULL) AS n_null, count(*) FILTER (valor_de_mercado_mi_rs = ' ') AS n_blank, count(*) FILTER (valor_de_mercado_mi_rs <> ' ' AND regexp_full_match(trim(replace(valor_de_mercado_mi_rs, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed, count(*) FILTER (valor_de_mercado_mi_rs <> ' ' AND NOT regexp_full_match(trim(replace(valor_de_mercado_mi_rs, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_failed FROM local_compra_raw
UNION ALL
SELECT 'indicadores_raw' AS raw_table, 'adocao_n' AS column_name, count(*) FILTER (adocao_n IS NULL) AS n_null, count(*) FILTER (adocao_n = ' ') AS n_blank, count(*) FILTER (adocao_n <> ' ' AND regexp_full_match(trim(replace(adocao_n, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed, count(*) FILTER (adocao_n <> ' ' AND NOT regexp_full_match(trim(replace(adocao_n, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_failed FROM indicadores_raw
UNION ALL
SELECT 'indicadores_raw' AS raw_table, 'adocao' AS column_name, count(*) FILTER (adocao IS NULL) AS n_null, count(*) FILTER (adocao = ' ') AS n_blank, count(*) FILTER (adocao <> ' ' AND regexp_full_match(trim(replace(adocao, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed, count(*) FILTER (adocao <> ' ' AND NOT regexp_full_match(trim(replace(adocao, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_failed FROM indicadores_raw
UNION ALL
SELECT 'indicadores_raw' AS raw_table, 'aplicacoes' AS column_name, count(*) FILTER (aplicacoes IS NULL) AS n_null, count(*) FILTER (aplicacoes = ' ') AS n_blank, count(*) FILTER (aplicacoes <> ' ' AND regexp_full_match(trim(replace(aplicacoes, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed, count(*) FILTER (aplicacoes <> ' ' AND NOT regexp_full_match(trim(replace(aplicacoes, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_failed FROM indicadores_raw
UNION ALL
SELECT 'indicadores_raw' AS raw_table, 'produtos_mistura' AS column_name, count(*) FILTER (produtos_mistura IS NULL) AS n_null, count(*) FILTER (produtos_mistura = ' ') AS n_blank, count(*) FILTER (produtos_mistura <> ' ' AND regexp_full_match(trim(replace(produtos_mistura, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed, count(*) FILTER (produtos_mistura <> ' ' AND NOT regexp_full_match(trim(replace(produtos_mistura, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_failed FROM indicadores_raw
UNION ALL
SELECT 'indicadores_raw' AS raw_table, 'custo_rs' AS column_name, count(*) FILTER (custo_rs IS NULL) AS n_null, count(*) FILTER (custo_rs = ' ') AS n_blank, count(*) FILTER (custo_rs <> ' ' AND regexp_full_match(trim(replace(custo_rs, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed, count(*) FILTER (custo_rs <> ' ' AND NOT regexp_full_match(trim(replace(custo_rs, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_failed FROM indicadores_raw
UNION ALL
SELECT 'indicadores_raw' AS raw_table, 'area_cultivada_1000_ha' AS column_name, count(*) FILTER (area_cultivada_1000_ha IS NULL) AS n_null, count(*) FILTER (area_cultivada_1000_ha = ' ') AS n_blank, count(*) FILTER (area_cultivada_1000_ha <> ' ' AND regexp_full_match(trim(replace(area_cultivada_1000_ha, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed, count(*) FILTER (area_cultivada_1000_ha <> ' ' AND NOT regexp_full_match(trim(replace(area_cultivada_1000_ha, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_failed FROM indicadores_raw
UNION ALL
SELECT 'indicadores_raw' AS raw_table, 'area_potencial_tratada_1000_ha' AS column_name, count(*) FILTER (area_potencial_tratada_1000_ha IS NULL) AS n_null, count(*) FILTER (area_potencial_tratada_1000_ha = ' ') AS n_blank, count(*) FILTER (area_potencial_tratada_1000_ha <> ' ' AND regexp_full_match(trim(replace(area_potencial_tratada_1000_ha, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed, count(*) FILTER (area_potencial_tratada_1000_ha <> ' ' AND NOT regexp_full_match(trim(replace(area_potencial_tratada_1000_ha, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_failed FROM indicadores_raw
UNION ALL
SELECT 'indicadores_raw' AS raw_table, 'valor_de_mercado_mi_rs' AS column_name, count(*) FILTER (valor_de_mercado_mi_rs IS NULL) AS n_null, count(*) FILTER (valor_de_mercado_mi_rs = ' ') AS n_blank, count(*) FILTER (valor_de_mercado_mi_rs <> ' ' AND regexp_full_match(trim(replace(valor_de_mercado_mi_rs, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed, count(*) FILTER (valor_de_mercado_mi_rs <> ' ' AND NOT regexp_full_match(trim(replace(valor_de_mercado_mi_rs, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_failed FROM indicadores_raw
UNION ALL
SELECT 'indicadores_raw' AS raw_table, 'dose_ha' AS column_name, count(*) FILTER (dose_ha IS NULL) AS n_null, count(*) FILTER (dose_ha = ' ') AS n_blank, count(*) FILTER (dose_ha <> ' ' AND regexp_full_match(trim(replace(dose_ha, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_parsed, count(*) FILTER (dose_ha <> ' ' AND NOT regexp_full_match(trim(replace(dose_ha, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_failed FROM indicadores_raw
