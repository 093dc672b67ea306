-- Latest survey-round line per (file, crop year, state, product) and its production.
WITH lines AS (
  SELECT DISTINCT ON (source_file, line_no) source_file, line_no, ano_agricola, upper(trim(uf)) AS uf, produto,
    CASE WHEN regexp_full_match(trim(levantamento), '[+-]?[0-9]+') THEN TRY_CAST(trim(levantamento) AS INTEGER) END AS levantamento,
    CASE WHEN regexp_full_match(trim(replace(producao_mil_t, ',', '.')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(producao_mil_t, ',', '.')) AS DECIMAL(38,10)) END AS production
  FROM crop_estimates
),
latest AS (
  SELECT source_file, ano_agricola, uf, produto, levantamento, line_no, production AS producao_mil_t FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, ano_agricola, uf, produto ORDER BY levantamento DESC NULLS LAST, line_no DESC) AS rn
    FROM lines
  ) WHERE rn = 1
)
SELECT * FROM latest
