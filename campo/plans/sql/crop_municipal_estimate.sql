-- Each state's latest crop estimate, shared among its municipalities by their last official production.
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
),
estimates AS (
  SELECT uf, TRY_CAST(left(ano_agricola, 4) AS INTEGER) + 1 AS year, strip_accents(upper(split_part(trim(produto), ' ', 1))) AS crop,
    sum(producao_mil_t) AS estimate
  FROM latest GROUP BY ALL HAVING estimate IS NOT NULL AND year IS NOT NULL
),
usable AS (
  SELECT *, try(json_transform(body, '[{"NC": "VARCHAR", "NN": "VARCHAR", "MC": "VARCHAR", "MN": "VARCHAR", "D1C": "VARCHAR", "D1N": "VARCHAR", "D2C": "VARCHAR", "D2N": "VARCHAR", "D3C": "VARCHAR", "D3N": "VARCHAR", "D4C": "VARCHAR", "D4N": "VARCHAR", "D5C": "VARCHAR", "D5N": "VARCHAR", "D6C": "VARCHAR", "D6N": "VARCHAR", "D7C": "VARCHAR", "D7N": "VARCHAR", "V": "VARCHAR"}]')) AS recs
  FROM stat_replies
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
replies AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, code, period ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM usable WHERE dataset = 'lavoura_temporaria_area'
  ) WHERE rn = 1
),
rec AS (SELECT code, period, unnest(recs) AS r FROM replies),
official AS (
  SELECT code, uf, TRY_CAST(period AS INTEGER) AS year, strip_accents(upper(split_part(trim(r.D4N), ' ', 1))) AS crop,
    sum(CASE WHEN r.V = '-' THEN 0 WHEN regexp_full_match(trim(r.V), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.V) AS BIGINT) END)::BIGINT AS t
  FROM rec JOIN (SELECT cd_mun AS code, min(uf) AS uf FROM municipalities GROUP BY cd_mun) USING (code)
  WHERE r.D3N = 'Quantidade produzida' GROUP BY ALL HAVING t IS NOT NULL
),
figures AS (
  SELECT e.year, e.crop, o.code, e.uf, max(o.year) AS official_year, arg_max(o.t, o.year) AS official_t, any_value(e.estimate) AS estimate
  FROM estimates e JOIN official o ON o.uf = e.uf AND o.crop = e.crop AND o.year <= e.year
  GROUP BY ALL
)
SELECT year, crop, code, uf, official_year, official_t,
  estimate::DOUBLE * official_t / sum(official_t) OVER (PARTITION BY uf, year, crop) AS production_mil_t
FROM figures WHERE official_t > 0
