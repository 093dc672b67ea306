-- Survey rows per raw table by the state of their municipality code.
SELECT 'base_mercado_raw' AS raw_table, CASE WHEN cod_ibge IS NULL THEN 'null' WHEN CASE WHEN regexp_full_match(trim(cod_ibge), '[+-]?[0-9]+') THEN TRY_CAST(trim(cod_ibge) AS INTEGER) END IS NULL THEN 'not_integer' WHEN CASE WHEN regexp_full_match(trim(cod_ibge), '[+-]?[0-9]+') THEN TRY_CAST(trim(cod_ibge) AS INTEGER) END NOT IN (SELECT cd_mun FROM municipalities) THEN 'unknown' ELSE 'ok' END AS status, count(*) AS n_rows
FROM base_mercado_raw GROUP BY ALL
UNION ALL
SELECT 'local_compra_raw' AS raw_table, CASE WHEN cod_ibge IS NULL THEN 'null' WHEN CASE WHEN regexp_full_match(trim(cod_ibge), '[+-]?[0-9]+') THEN TRY_CAST(trim(cod_ibge) AS INTEGER) END IS NULL THEN 'not_integer' WHEN CASE WHEN regexp_full_match(trim(cod_ibge), '[+-]?[0-9]+') THEN TRY_CAST(trim(cod_ibge) AS INTEGER) END NOT IN (SELECT cd_mun FROM municipalities) THEN 'unknown' ELSE 'ok' END AS status, count(*) AS n_rows
FROM local_compra_raw GROUP BY ALL
UNION ALL
SELECT 'indicadores_raw' AS raw_table, CASE WHEN cod_ibge IS NULL THEN 'null' WHEN CASE WHEN regexp_full_match(trim(cod_ibge), '[+-]?[0-9]+') THEN TRY_CAST(trim(cod_ibge) AS INTEGER) END IS NULL THEN 'not_integer' WHEN CASE WHEN regexp_full_match(trim(cod_ibge), '[+-]?[0-9]+') THEN TRY_CAST(trim(cod_ibge) AS INTEGER) END NOT IN (SELECT cd_mun FROM municipalities) THEN 'unknown' ELSE 'ok' END AS status, count(*) AS n_rows
FROM indicadores_raw GROUP BY ALL
