-- Grid of every dataset, municipality and year 2005-2024 without a usable reply.
WITH usable AS (
  SELECT *, try(json_transform(body, '[{"NC": "VARCHAR", "NN": "VARCHAR", "MC": "VARCHAR", "MN": "VARCHAR", "D1C": "VARCHAR", "D1N": "VARCHAR", "D2C": "VARCHAR", "D2N": "VARCHAR", "D3C": "VARCHAR", "D3N": "VARCHAR", "D4C": "VARCHAR", "D4N": "VARCHAR", "D5C": "VARCHAR", "D5N": "VARCHAR", "D6C": "VARCHAR", "D6N": "VARCHAR", "D7C": "VARCHAR", "D7N": "VARCHAR", "V": "VARCHAR"}]')) AS recs
  FROM stat_replies
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
grid AS (
  SELECT d.dataset, m.cd_mun AS code, y.period
  FROM (SELECT DISTINCT dataset FROM stat_replies) d,
       (SELECT DISTINCT cd_mun FROM municipalities) m,
       (SELECT range::VARCHAR AS period FROM range(2005, 2025)) y
)
SELECT dataset, code, period FROM grid
EXCEPT SELECT dataset, code, period FROM usable
