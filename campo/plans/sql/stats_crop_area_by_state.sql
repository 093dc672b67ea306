-- Planted area per state, year and crop from the latest usable reply of each request of the
-- temporary-crop dataset; non-integer values are counted as missing.
WITH usable AS (
  SELECT *, try(json_transform(body, '[{"NC": "VARCHAR", "NN": "VARCHAR", "MC": "VARCHAR", "MN": "VARCHAR", "D1C": "VARCHAR", "D1N": "VARCHAR", "D2C": "VARCHAR", "D2N": "VARCHAR", "D3C": "VARCHAR", "D3N": "VARCHAR", "D4C": "VARCHAR", "D4N": "VARCHAR", "D5C": "VARCHAR", "D5N": "VARCHAR", "D6C": "VARCHAR", "D6N": "VARCHAR", "D7C": "VARCHAR", "D7N": "VARCHAR", "V": "VARCHAR"}]')) AS recs
  FROM stat_replies
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, code, period ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM usable WHERE dataset = 'lavoura_temporaria_area'
  ) WHERE rn = 1
),
rec AS (SELECT code, unnest(recs) AS r FROM latest),
states AS (SELECT cd_mun, min(uf) AS uf FROM municipalities GROUP BY cd_mun)
SELECT s.uf, CASE WHEN regexp_full_match(trim(r.D2C), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.D2C) AS INTEGER) END AS year, r.D4N AS crop, sum(CASE WHEN regexp_full_match(trim(r.V), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.V) AS BIGINT) END) AS area_ha,
  count(*) FILTER (CASE WHEN regexp_full_match(trim(r.V), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.V) AS BIGINT) END IS NULL) AS n_missing, count(DISTINCT rec.code) AS n_municipalities
FROM rec JOIN states s ON s.cd_mun = rec.code
WHERE r.D3N = 'Área plantada'
GROUP BY ALL
