-- Staged etl_meta: one row per distinct payload, its copy count and earliest landing date.
WITH g AS (
  SELECT "etl_id", "service", "mode", "timestamp_start", "timestamp_end", COUNT(*) AS distinct_count, MIN(CAST(strptime(regexp_extract(source_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE)) AS landing
  FROM etl_meta GROUP BY "etl_id", "service", "mode", "timestamp_start", "timestamp_end"
)
SELECT "etl_id", "service", "mode", "timestamp_start", "timestamp_end", distinct_count, CAST(year(landing) AS INTEGER) AS year,
       CAST(month(landing) AS INTEGER) AS month, CAST(day(landing) AS INTEGER) AS day
FROM g
