-- Every key and type violation in the raw buffer_meta files.
WITH files AS (
  SELECT path, TRY_CAST(body AS JSON) AS doc, json_valid(body) AS ok FROM raw_files WHERE path LIKE '%/raw/buffer_meta/%'
), shapes AS (
  SELECT path, doc, COALESCE(ok AND json_type(doc) = 'ARRAY', false) AS is_array FROM files
), elems AS (
  SELECT path, CAST(u.i - 1 AS INTEGER) AS row_index, u.e AS elem
  FROM shapes, unnest(CASE WHEN is_array THEN TRY_CAST(doc AS JSON[]) ELSE [] END) WITH ORDINALITY AS u(e, i)
), keys(k, kind, pos) AS (VALUES ('etl_id', 'string', 0), ('msg_id', 'string', 1), ('checksum', 'string', 2), ('headers', 'string', 3), ('key', 'string', 4), ('offset', 'integer', 5), ('partition', 'integer', 6), ('serialized_key_size', 'integer', 7), ('serialized_value_size', 'integer', 8), ('timestamp', 'timestamp', 9), ('timestamp_type', 'integer', 10), ('topic', 'string', 11), ('_is_protocol', 'boolean', 12)
), vals AS (
  SELECT e.path, e.row_index, k.k, k.kind, json_exists(e.elem, '$."' || k.k || '"') AS present,
         json_type(json_extract(e.elem, '$."' || k.k || '"')) AS t,
         json_extract(e.elem, '$."' || k.k || '"') AS v
  FROM elems e, keys k WHERE json_type(e.elem) = 'OBJECT'
), checked AS (
  SELECT path, row_index, k AS "column",
         CASE
           WHEN NOT present THEN 'missing_key'
           WHEN t = 'NULL' OR (t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(v AS DOUBLE) = 0)
                OR (t = 'VARCHAR' AND json_extract_string(v, '$') = '') OR (t = 'BOOLEAN' AND NOT TRY_CAST(v AS BOOLEAN))
                OR (t = 'ARRAY' AND json_array_length(v) = 0) OR (t = 'OBJECT' AND len(json_keys(v)) = 0) THEN NULL
           WHEN kind = 'string' AND t <> 'VARCHAR' THEN 'wrong_type'
           WHEN kind = 'integer' AND NOT (t IN ('BIGINT', 'UBIGINT') OR (t = 'BOOLEAN' AND TRY_CAST(v AS BOOLEAN))) THEN 'wrong_type'
           WHEN kind = 'boolean' AND NOT (t = 'BOOLEAN' AND TRY_CAST(v AS BOOLEAN)) THEN 'wrong_type'
           WHEN kind = 'timestamp' AND t <> 'VARCHAR' THEN 'wrong_type'
           WHEN kind = 'timestamp' AND NOT regexp_full_match(json_extract_string(v, '$'),
                '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]{1,6})?)?') THEN 'bad_timestamp'
           WHEN kind = 'timestamp' AND try_strptime(regexp_extract(json_extract_string(v, '$'), '^[0-9]+-[0-9]+-[0-9]+'), '%Y-%m-%d') IS NULL
                THEN 'bad_timestamp'
           WHEN kind = 'timestamp' AND regexp_full_match(json_extract_string(v, '$'), '.*T.*') AND
                try_strptime(regexp_extract(json_extract_string(v, '$'), 'T([0-9:]+)', 1), '%H:%M:%S') IS NULL THEN 'bad_timestamp'
         END AS rule
  FROM vals
)
SELECT path, CAST(strptime(regexp_extract(path, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE) AS day, CAST(NULL AS INTEGER) AS row_index, CAST(NULL AS VARCHAR) AS "column", 'not_array' AS rule
FROM shapes WHERE NOT is_array
UNION ALL
SELECT path, CAST(strptime(regexp_extract(path, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE), row_index, NULL, 'not_object' FROM elems WHERE json_type(elem) <> 'OBJECT'
UNION ALL
SELECT path, CAST(strptime(regexp_extract(path, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE), row_index, "column", rule FROM checked WHERE rule IS NOT NULL
