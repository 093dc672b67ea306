-- Latest usable reply per (dataset, code, period), ties to the greatest request_id, with the
-- number of usable replies of the request.
WITH usable AS (
  SELECT *, try(json_transform(body, '[{"NC": "VARCHAR", "NN": "VARCHAR", "MC": "VARCHAR", "MN": "VARCHAR", "D1C": "VARCHAR", "D1N": "VARCHAR", "D2C": "VARCHAR", "D2N": "VARCHAR", "D3C": "VARCHAR", "D3N": "VARCHAR", "D4C": "VARCHAR", "D4N": "VARCHAR", "D5C": "VARCHAR", "D5N": "VARCHAR", "D6C": "VARCHAR", "D6N": "VARCHAR", "D7C": "VARCHAR", "D7N": "VARCHAR", "V": "VARCHAR"}]')) AS recs
  FROM stat_replies
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
)
SELECT dataset, code, period, request_id, fetched_at, n_usable FROM (
  SELECT dataset, code, period, request_id, fetched_at,
    row_number() OVER (PARTITION BY dataset, code, period ORDER BY fetched_at DESC, request_id DESC) AS rn,
    count(*) OVER (PARTITION BY dataset, code, period) AS n_usable
  FROM usable
) WHERE rn = 1
