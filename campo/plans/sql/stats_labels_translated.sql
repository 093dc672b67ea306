-- Records with unit, variable name and category name replaced by their English term when
-- the whole text is a vocabulary term.
WITH usable AS (
  SELECT *, try(json_transform(body, '[{"NC": "VARCHAR", "NN": "VARCHAR", "MC": "VARCHAR", "MN": "VARCHAR", "D1C": "VARCHAR", "D1N": "VARCHAR", "D2C": "VARCHAR", "D2N": "VARCHAR", "D3C": "VARCHAR", "D3N": "VARCHAR", "D4C": "VARCHAR", "D4N": "VARCHAR", "D5C": "VARCHAR", "D5N": "VARCHAR", "D6C": "VARCHAR", "D6N": "VARCHAR", "D7C": "VARCHAR", "D7N": "VARCHAR", "V": "VARCHAR"}]')) AS recs
  FROM stat_replies
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
rec AS (
  SELECT dataset, request_id, code, period, fetched_at, unnest(recs) AS r, generate_subscripts(recs, 1) AS pos
  FROM usable
),
voc AS (SELECT DISTINCT term_pt, term_en FROM vocabulary)
SELECT dataset, request_id, r.D1C AS cod_ibge, r.D2C AS cd_year, r.D3C AS cd_variable,
  coalesce(v1.term_en, r.D3N) AS nm_variable, r.D4C AS cd_category, coalesce(v2.term_en, r.D4N) AS nm_category,
  coalesce(v3.term_en, r.MN) AS unit, r.V AS value
FROM rec
LEFT JOIN voc v1 ON v1.term_pt = r.D3N
LEFT JOIN voc v2 ON v2.term_pt = r.D4N
LEFT JOIN voc v3 ON v3.term_pt = r.MN
