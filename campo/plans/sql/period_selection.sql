-- Records whose year is 2006, in 2010..2012, or 2020.
WITH usable AS (
  SELECT *, try(json_transform(body, '[{"NC": "VARCHAR", "NN": "VARCHAR", "MC": "VARCHAR", "MN": "VARCHAR", "D1C": "VARCHAR", "D1N": "VARCHAR", "D2C": "VARCHAR", "D2N": "VARCHAR", "D3C": "VARCHAR", "D3N": "VARCHAR", "D4C": "VARCHAR", "D4N": "VARCHAR", "D5C": "VARCHAR", "D5N": "VARCHAR", "D6C": "VARCHAR", "D6N": "VARCHAR", "D7C": "VARCHAR", "D7N": "VARCHAR", "V": "VARCHAR"}]')) AS recs
  FROM stat_replies
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
rec AS (
  SELECT dataset, request_id, code, period, fetched_at, unnest(recs) AS r, generate_subscripts(recs, 1) AS pos
  FROM usable
)
SELECT dataset, request_id, r.D1C AS cod_ibge, CASE WHEN regexp_full_match(trim(r.D2C), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.D2C) AS INTEGER) END AS year, r.D3C AS cd_variable, r.D4C AS cd_category, r.V AS value
FROM rec WHERE CASE WHEN regexp_full_match(trim(r.D2C), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.D2C) AS INTEGER) END IN (2006, 2020) OR CASE WHEN regexp_full_match(trim(r.D2C), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.D2C) AS INTEGER) END BETWEEN 2010 AND 2012
