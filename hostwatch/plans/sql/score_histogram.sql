-- Scores in forty equal-width bins.
WITH s AS (SELECT anomaly_score AS x FROM anomaly_results WHERE anomaly_score IS NOT NULL),
b0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM s),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0 WHERE lo0 IS NOT NULL),
bw AS (SELECT lo, hi, (hi - lo) / 40.0 AS w FROM b),
c AS (SELECT CAST(least(floor((x - lo) / w) + 1, 40) AS INTEGER) AS bin, count(*) AS cnt FROM s, bw GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 41))
SELECT g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, CAST(coalesce(c.cnt, 0) AS BIGINT) AS count
FROM g CROSS JOIN bw LEFT JOIN c ON c.bin = g.bin ORDER BY g.bin
