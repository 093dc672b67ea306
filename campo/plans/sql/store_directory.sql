-- Per store id of the purchase-place survey: its most frequent name, the company made from it, and
-- the smallest store id of that company.
WITH parsed AS (
  SELECT CASE WHEN regexp_full_match(trim(idlocal_compra), '[+-]?[0-9]+') THEN TRY_CAST(trim(idlocal_compra) AS INTEGER) END AS store_id,
    CASE WHEN regexp_matches(local_compra, '\S') THEN local_compra END AS name
  FROM local_compra_raw
),
counts AS (SELECT store_id, name, count(*) AS n FROM parsed WHERE store_id IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY name IS NULL, n DESC, name) AS place FROM counts),
named AS (SELECT store_id, name FROM ranked WHERE place = 1),
step1 AS (SELECT *, coalesce(nullif(strip_accents(upper(name)), ''), name) AS c FROM named),
step2 AS (SELECT * REPLACE (coalesce(nullif(translate(c, './', ''), ''), c) AS c) FROM step1),
step3 AS (SELECT * REPLACE (coalesce(nullif(trim(regexp_replace(c, '\s+', ' ', 'g')), ''), c) AS c) FROM step2),
step4 AS (SELECT * REPLACE (coalesce(nullif(trim(regexp_replace(c, '( - |\()(.|\n)*$', '')), ''), c) AS c) FROM step3),
step5 AS (SELECT * REPLACE (coalesce(nullif(regexp_replace(c, '( (LTDA|SA|EIRELI|ME))+$', ''), ''), c) AS c) FROM step4)
SELECT store_id, name, c AS company,
  CASE WHEN c IS NULL THEN store_id ELSE min(store_id) OVER (PARTITION BY c) END AS company_id
FROM step5
