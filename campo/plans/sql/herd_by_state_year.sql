-- Heads and municipalities per state, year and herd type.
WITH voc AS (SELECT DISTINCT term_pt, term_en FROM vocabulary),
kept AS (SELECT * FROM product_units WHERE variable IS DISTINCT FROM 'Valor produzido (Mil Reais)'),
pairs AS (SELECT product, variable, min(seq) AS first_seq FROM kept GROUP BY product, variable),
units AS (SELECT product, arg_max_null(variable, first_seq) AS variable FROM pairs GROUP BY product),
parsed AS (
  SELECT *, CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
    THEN try(json_transform(body, '[{"resultados": [{"classificacoes": [{"categoria": "MAP(VARCHAR, VARCHAR)"}], "series": [{"serie": "MAP(VARCHAR, VARCHAR)"}]}]}]')) END AS doc
  FROM livestock_replies
),
items AS (
  SELECT request_id, survey, unnest(doc[1].resultados) AS x, generate_subscripts(doc[1].resultados, 1) AS pos
  FROM parsed WHERE doc IS NOT NULL
),
item_vals AS (
  SELECT request_id, survey, pos, map_values(x.classificacoes[1].categoria)[1] AS label,
    CASE WHEN survey = 'herd' THEN map_values(x.series[2].serie)[1] ELSE map_values(x.series[1].serie)[1] END AS value_text,
    coalesce(len(x.series), 0) > CASE WHEN survey = 'herd' THEN 1 ELSE 0 END AS has_series
  FROM items
),
item_checks AS (
  SELECT request_id, bool_or(NOT has_series) AS missing_series,
    bool_or(NOT coalesce(value_text IN ('-', '..', '...', 'X') OR (regexp_full_match(trim(value_text), '[+-]?[0-9]+') AND TRY_CAST(trim(value_text) AS BIGINT) IS NOT NULL), false)) AS bad_value,
    bool_or(label IS NULL OR label NOT IN (SELECT product FROM units)) AS unknown_product
  FROM item_vals GROUP BY request_id
),
assessed AS (
  SELECT p.request_id, p.survey, p.year, p.code, p.attempt, p.fetched_at,
    CASE WHEN p.status IS NULL OR p.body IS NULL THEN 'no_reply'
      WHEN p.status <> 200 THEN 'http_error'
      WHEN p.doc IS NULL THEN 'not_json'
      WHEN len(p.doc) = 0 OR coalesce(len(p.doc[1].resultados), 0) = 0 THEN 'empty'
      WHEN coalesce(i.missing_series, false) THEN 'missing_series'
      WHEN coalesce(i.bad_value, false) THEN 'bad_value'
      WHEN p.survey = 'product_quantity' AND coalesce(i.unknown_product, false) THEN 'unknown_product'
    END AS error
  FROM parsed p LEFT JOIN item_checks i ON i.request_id = p.request_id
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY survey, code, year ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM assessed WHERE error IS NULL
  ) WHERE rn = 1
),
rows AS (
  SELECT l.survey, l.request_id, l.fetched_at, iv.pos, l.code::VARCHAR AS code, l.year::VARCHAR AS year,
    coalesce(v.term_en, iv.label) AS label, iv.label AS raw_label, CASE WHEN iv.value_text IN ('-', '..', '...', 'X') THEN 0::BIGINT WHEN regexp_full_match(trim(iv.value_text), '[+-]?[0-9]+') THEN TRY_CAST(trim(iv.value_text) AS BIGINT) END AS value
  FROM latest l JOIN item_vals iv ON iv.request_id = l.request_id LEFT JOIN voc v ON v.term_pt = iv.label
),
herd AS (SELECT code, year, label AS type_of_herd, value FROM rows WHERE survey = 'herd'),
quantity AS (
  SELECT r.code, r.year, r.label AS type_of_product, coalesce(v.term_en, u.variable) AS unit, r.value
  FROM rows r JOIN units u ON u.product = r.raw_label LEFT JOIN voc v ON v.term_pt = u.variable
  WHERE r.survey = 'product_quantity'
),
value_rows AS (SELECT code, year, label AS type_of_product, 'Thousand Reais' AS unit, value FROM rows WHERE survey = 'product_value'),
grid AS (
  SELECT s.survey, y.year, m.cd_mun AS code
  FROM (SELECT unnest(['herd', 'product_quantity', 'product_value']) AS survey) s,
       (SELECT range::INTEGER AS year FROM range(2005, 2025)) y,
       (SELECT DISTINCT cd_mun FROM municipalities) m
),
cells AS (SELECT survey, year, code, bool_or(error IS NULL) AS done FROM assessed GROUP BY ALL)
SELECT s.uf, h.year, h.type_of_herd, sum(h.value) AS heads, count(DISTINCT h.code) AS n_municipalities
FROM herd h JOIN (SELECT cd_mun, min(uf) AS uf FROM municipalities GROUP BY cd_mun) s ON s.cd_mun = h.code::BIGINT
GROUP BY ALL
