-- Raw rows whose harvest year and unified harvest year both parse and differ.
SELECT 'base_mercado_raw' AS raw_table, CASE WHEN regexp_full_match(trim(safra), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra) AS INTEGER) END AS safra, CASE WHEN regexp_full_match(trim(safra_unificada), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra_unificada) AS INTEGER) END AS safra_unificada, count(*) AS n_rows
FROM base_mercado_raw
WHERE CASE WHEN regexp_full_match(trim(safra), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra) AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(safra_unificada), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra_unificada) AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(safra), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra) AS INTEGER) END <> CASE WHEN regexp_full_match(trim(safra_unificada), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra_unificada) AS INTEGER) END GROUP BY ALL
UNION ALL
SELECT 'local_compra_raw' AS raw_table, CASE WHEN regexp_full_match(trim(safra), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra) AS INTEGER) END AS safra, CASE WHEN regexp_full_match(trim(safra_unificada), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra_unificada) AS INTEGER) END AS safra_unificada, count(*) AS n_rows
FROM local_compra_raw
WHERE CASE WHEN regexp_full_match(trim(safra), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra) AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(safra_unificada), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra_unificada) AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(safra), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra) AS INTEGER) END <> CASE WHEN regexp_full_match(trim(safra_unificada), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra_unificada) AS INTEGER) END GROUP BY ALL
UNION ALL
SELECT 'indicadores_raw' AS raw_table, CASE WHEN regexp_full_match(trim(safra), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra) AS INTEGER) END AS safra, CASE WHEN regexp_full_match(trim(safra_unificada), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra_unificada) AS INTEGER) END AS safra_unificada, count(*) AS n_rows
FROM indicadores_raw
WHERE CASE WHEN regexp_full_match(trim(safra), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra) AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(safra_unificada), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra_unificada) AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(safra), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra) AS INTEGER) END <> CASE WHEN regexp_full_match(trim(safra_unificada), '[+-]?[0-9]+') THEN TRY_CAST(trim(safra_unificada) AS INTEGER) END GROUP BY ALL
