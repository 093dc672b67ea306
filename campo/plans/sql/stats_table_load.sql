-- One row per record of each usable statistics reply (status 200, body a JSON array),
-- coded fields renamed, values kept as text.
WITH usable AS (
  SELECT *, try(json_transform(body, '[{"NC": "VARCHAR", "NN": "VARCHAR", "MC": "VARCHAR", "MN": "VARCHAR", "D1C": "VARCHAR", "D1N": "VARCHAR", "D2C": "VARCHAR", "D2N": "VARCHAR", "D3C": "VARCHAR", "D3N": "VARCHAR", "D4C": "VARCHAR", "D4N": "VARCHAR", "D5C": "VARCHAR", "D5N": "VARCHAR", "D6C": "VARCHAR", "D6N": "VARCHAR", "D7C": "VARCHAR", "D7N": "VARCHAR", "V": "VARCHAR"}]')) AS recs
  FROM stat_replies
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
rec AS (
  SELECT dataset, request_id, code, period, fetched_at, unnest(recs) AS r, generate_subscripts(recs, 1) AS pos
  FROM usable
)
SELECT dataset, request_id, r.NC AS cd_nv_territory, r.NN AS nv_territory, r.MC AS cd_unit, r.MN AS unit, r.D1C AS cod_ibge, r.D1N AS nm_ibge, r.D2C AS cd_year, r.D2N AS year, r.D3C AS cd_variable, r.D3N AS nm_variable, r.D4C AS cd_category, r.D4N AS nm_category, r.D5C AS cd_landuse, r.D5N AS nm_landuse, r.D6C AS cd_activity, r.D6N AS nm_activity, r.D7C AS cd_gender, r.D7N AS nm_gender, r.V AS value FROM rec
