-- Staged stage_buffer_meta rows of the two latest staged dates.
WITH staged AS (
  WITH g AS (
    SELECT "etl_id", "msg_id", "checksum", "headers", "key", "offset", "partition", "serialized_key_size", "serialized_value_size", "timestamp", "timestamp_type", "topic", "_is_protocol", COUNT(*) AS distinct_count, MIN(CAST(strptime(regexp_extract(source_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE)) AS landing
    FROM buffer_meta GROUP BY "etl_id", "msg_id", "checksum", "headers", "key", "offset", "partition", "serialized_key_size", "serialized_value_size", "timestamp", "timestamp_type", "topic", "_is_protocol"
  )
  SELECT "etl_id", "msg_id", "checksum", "headers", "key", "offset", "partition", "serialized_key_size", "serialized_value_size", "timestamp", "timestamp_type", "topic", "_is_protocol", distinct_count, CAST(year(landing) AS INTEGER) AS year,
         CAST(month(landing) AS INTEGER) AS month, CAST(day(landing) AS INTEGER) AS day
  FROM g
), days AS (
  SELECT DISTINCT year, month, day FROM staged WHERE year IS NOT NULL
  ORDER BY make_date(year, month, day) DESC LIMIT 2
)
SELECT s.* FROM staged s JOIN days d ON d.year = s.year AND d.month = s.month AND d.day = s.day
