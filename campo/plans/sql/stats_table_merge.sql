-- Upsert of all usable replies' records by key (NULL equal to NULL): the record applied last,
-- by fetch time, request_id and position in the reply, gives value and request_id.
WITH usable AS (
  SELECT *, try(json_transform(body, '[{"NC": "VARCHAR", "NN": "VARCHAR", "MC": "VARCHAR", "MN": "VARCHAR", "D1C": "VARCHAR", "D1N": "VARCHAR", "D2C": "VARCHAR", "D2N": "VARCHAR", "D3C": "VARCHAR", "D3N": "VARCHAR", "D4C": "VARCHAR", "D4N": "VARCHAR", "D5C": "VARCHAR", "D5N": "VARCHAR", "D6C": "VARCHAR", "D6N": "VARCHAR", "D7C": "VARCHAR", "D7N": "VARCHAR", "V": "VARCHAR"}]')) AS recs
  FROM stat_replies
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
rec AS (
  SELECT dataset, request_id, code, period, fetched_at, unnest(recs) AS r, generate_subscripts(recs, 1) AS pos
  FROM usable
),
keyed AS (
  SELECT dataset, r.D1C AS cod_ibge, r.D2C AS cd_year, r.D3C AS cd_variable, r.D4C AS cd_category,
    r.D5C AS cd_landuse, r.D6C AS cd_activity, r.D7C AS cd_gender, r.V AS value, request_id, fetched_at, pos
  FROM rec
)
SELECT dataset, cod_ibge, cd_year, cd_variable, cd_category, cd_landuse, cd_activity, cd_gender, value, request_id FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, cod_ibge, cd_year, cd_variable, cd_category, cd_landuse, cd_activity, cd_gender ORDER BY fetched_at DESC, request_id DESC, pos DESC) AS rn FROM keyed
) WHERE rn = 1
