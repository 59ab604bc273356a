-- Broker records and bytes per topic and minute, one row per distinct record.
WITH recs AS (
  SELECT topic, "partition", "offset", MIN("timestamp") AS ts,
         MAX(serialized_value_size) AS v, MAX(serialized_key_size) AS k
  FROM buffer_meta GROUP BY topic, "partition", "offset"
)
SELECT topic, date_trunc('minute', ts) AS minute, COUNT(*) AS records,
       CAST(COALESCE(SUM(v), 0) AS BIGINT) AS value_bytes,
       CAST(COALESCE(SUM(CASE WHEN k > 0 THEN k END), 0) AS BIGINT) AS key_bytes
FROM recs GROUP BY 1, 2
