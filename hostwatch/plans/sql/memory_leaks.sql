-- Per host and boot, how fast memory use grew.
WITH d AS (SELECT DISTINCT id, host, "timestamp" AS ts, boot_time, CASE WHEN isnan(memory_percent) THEN NULL ELSE memory_percent END AS y FROM raw_readings),
o AS (SELECT *, coalesce(epoch_us(boot_time) - epoch_us(lag(boot_time) OVER (PARTITION BY host ORDER BY boot_time)) > 2000000, TRUE) AS starts FROM d),
b AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY host ORDER BY boot_time ROWS UNBOUNDED PRECEDING) AS boot FROM o),
f AS (SELECT *, min(boot_time) OVER (PARTITION BY host, boot) AS booted_at, epoch_us(ts) / 86400000000.0 - 20000 AS x FROM b),
s AS (SELECT host, booted_at, count(*) AS readings, min(ts) AS first_reading, max(ts) AS last_reading, covar_pop(y, x) / nullif(var_pop(x), 0) AS slope
      FROM f WHERE y BETWEEN 0 AND 100 GROUP BY host, booted_at)
SELECT host, booted_at, readings, first_reading, last_reading,
       CASE WHEN first_reading < last_reading THEN CASE WHEN abs(slope) <= 1e-9 THEN 0 ELSE slope END END AS growth_per_day
FROM s
