-- Message trail over views log_meta, buffer_meta and etl_meta.
WITH log AS (
  SELECT DISTINCT etl_id, msg_id, level, "timestamp", name, log_message FROM log_meta
), buf AS (
  SELECT DISTINCT etl_id, msg_id, checksum, headers, "key", "offset", "partition",
         serialized_key_size, serialized_value_size, "timestamp", timestamp_type, topic, _is_protocol
  FROM buffer_meta
), runs AS (
  SELECT DISTINCT etl_id, service, mode, timestamp_start, timestamp_end FROM etl_meta
)
SELECT l.etl_id, l.msg_id, l."timestamp" AS log_timestamp, b."timestamp" AS buffer_timestamp,
       r.timestamp_start AS etl_timestamp_start, r.timestamp_end AS etl_timestamp_end,
       b.serialized_value_size AS buffer_content_size, r.service AS etl_service, r.mode AS etl_mode,
       CAST(year(l."timestamp") AS INTEGER) AS year,
       CAST(month(l."timestamp") AS INTEGER) AS month,
       CAST(day(l."timestamp") AS INTEGER) AS day
FROM log l
LEFT JOIN buf b ON b.msg_id = l.msg_id
LEFT JOIN runs r ON r.etl_id = l.etl_id
