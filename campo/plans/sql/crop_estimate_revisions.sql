-- Each line's production against the line before it in round order within its group.
WITH lines AS (
  SELECT DISTINCT ON (source_file, line_no) source_file, line_no, ano_agricola, upper(trim(uf)) AS uf, produto,
    CASE WHEN regexp_full_match(trim(levantamento), '[+-]?[0-9]+') THEN TRY_CAST(trim(levantamento) AS INTEGER) END AS levantamento,
    CASE WHEN regexp_full_match(trim(replace(producao_mil_t, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(producao_mil_t, ',', '.')) AS DECIMAL(38,10)) END AS production
  FROM crop_estimates
)
SELECT source_file, line_no, levantamento, production, prev_line_no, prev_production,
  (production - prev_production)::DECIMAL(38,10) AS revision FROM (
  SELECT *, lag(line_no) OVER w AS prev_line_no, lag(production) OVER w AS prev_production FROM lines
  WINDOW w AS (PARTITION BY source_file, ano_agricola, uf, produto ORDER BY levantamento NULLS FIRST, line_no)
)
