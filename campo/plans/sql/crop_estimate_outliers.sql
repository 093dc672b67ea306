-- Lines whose production moved by more than a factor of two from the previous line in round
-- order within its group (or from 0 to anything else); both productions present.
WITH lines AS (
  SELECT DISTINCT ON (source_file, line_no) source_file, line_no, ano_agricola, upper(trim(uf)) AS uf, produto,
    CASE WHEN regexp_full_match(trim(levantamento), '[+-]?[0-9]+') THEN TRY_CAST(trim(levantamento) AS INTEGER) END AS levantamento,
    CASE WHEN regexp_full_match(trim(replace(producao_mil_t, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(producao_mil_t, ',', '.')) AS DECIMAL(38,10)) END AS production
  FROM crop_estimates
),
paired AS (
  SELECT *, lag(levantamento) OVER w AS prev_levantamento, lag(line_no) OVER w AS prev_line_no,
    lag(production) OVER w AS prev_production
  FROM lines
  WINDOW w AS (PARTITION BY source_file, ano_agricola, uf, produto ORDER BY levantamento NULLS FIRST, line_no)
),
rated AS (
  SELECT *, CASE WHEN prev_production <> 0 THEN production::DOUBLE / prev_production::DOUBLE END AS ratio FROM paired
)
SELECT source_file, ano_agricola, uf, produto, levantamento, line_no, production, prev_levantamento, prev_line_no,
  prev_production, ratio
FROM rated
WHERE production IS NOT NULL AND prev_production IS NOT NULL
  AND CASE WHEN prev_production = 0 THEN production <> 0 ELSE ratio > 2.0 OR ratio < 0.5 END
