-- Dimension labels held by two or more members, with the members' ids ascending.
WITH m AS (SELECT DISTINCT dimension, id, label FROM dimension_members)
SELECT dimension, label, list_sort(list(id::INTEGER)) AS ids, count(*) AS n
FROM m GROUP BY dimension, label HAVING count(*) >= 2
