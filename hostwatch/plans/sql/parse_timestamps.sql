-- Each reading's timestamp text parsed on its own.
SELECT id, "timestamp" AS timestamp_text,
  CASE WHEN regexp_full_match(trim("timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
       THEN TRY_CAST(trim("timestamp") AS TIMESTAMP) END AS ts
FROM metrics
