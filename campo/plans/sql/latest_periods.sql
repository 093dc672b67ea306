-- The three latest years with data (status 200, non-empty JSON array) of each dataset.
WITH usable AS (
  SELECT *, try(json_transform(body, '[{"NC": "VARCHAR", "NN": "VARCHAR", "MC": "VARCHAR", "MN": "VARCHAR", "D1C": "VARCHAR", "D1N": "VARCHAR", "D2C": "VARCHAR", "D2N": "VARCHAR", "D3C": "VARCHAR", "D3N": "VARCHAR", "D4C": "VARCHAR", "D4N": "VARCHAR", "D5C": "VARCHAR", "D5N": "VARCHAR", "D6C": "VARCHAR", "D6N": "VARCHAR", "D7C": "VARCHAR", "D7N": "VARCHAR", "V": "VARCHAR"}]')) AS recs
  FROM stat_replies
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
years AS (SELECT DISTINCT dataset, CASE WHEN regexp_full_match(trim(period), '[+-]?[0-9]+') THEN TRY_CAST(trim(period) AS INTEGER) END AS year FROM usable WHERE len(recs) > 0)
SELECT dataset, period_rank::INTEGER AS period_rank, year FROM (
  SELECT dataset, year, row_number() OVER (PARTITION BY dataset ORDER BY year DESC) AS period_rank
  FROM years WHERE year IS NOT NULL
) WHERE period_rank <= 3
