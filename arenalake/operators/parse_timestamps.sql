-- Every string timestamp in raw lobby and turn elements, parsed in the three accepted forms.
WITH files AS (
  SELECT path, TRY_CAST(body AS JSON) AS doc FROM raw_files
  WHERE (path LIKE '%/raw/lib_server_game/%' OR path LIKE '%/raw/lib_server_lobby/%') AND json_valid(body)
), elems AS (
  SELECT path, CAST(u.i - 1 AS INTEGER) AS row_index, u.e AS elem
  FROM files, unnest(CASE WHEN json_type(doc) = 'ARRAY' THEN TRY_CAST(doc AS JSON[]) ELSE [] END) WITH ORDINALITY AS u(e, i)
), texts AS (
  SELECT path, row_index, json_extract_string(elem, '$.timestamp') AS text FROM elems
  WHERE json_type(elem) = 'OBJECT' AND json_type(json_extract(elem, '$.timestamp')) = 'VARCHAR'
), parsed AS (
  SELECT path, row_index, text,
         CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]{1,6})?)?')
              THEN try_strptime(CASE WHEN regexp_full_match(text, '.*\.[0-9]+') THEN text
                                     WHEN regexp_full_match(text, '.*T.*') THEN text || '.0'
                                     ELSE text || 'T0:0:0.0' END, '%Y-%m-%dT%H:%M:%S.%f') END AS parsed
  FROM texts
)
SELECT path, row_index, text, CAST(parsed AS TIMESTAMP) AS parsed, parsed IS NOT NULL AS ok FROM parsed
