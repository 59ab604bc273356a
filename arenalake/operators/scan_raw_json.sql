-- Raw lobby elements as typed rows, with the contract's types applied.
WITH files AS (
  SELECT path, TRY_CAST(body AS JSON) AS doc FROM raw_files
  WHERE path LIKE '%/raw/lib_server_lobby/%' AND json_valid(body)
), elems AS (
  SELECT path, CAST(u.i - 1 AS INTEGER) AS row_index, u.e AS elem
  FROM files, unnest(CASE WHEN json_type(doc) = 'ARRAY' THEN TRY_CAST(doc AS JSON[]) ELSE [] END) WITH ORDINALITY AS u(e, i)
)
SELECT path, row_index,
       CASE WHEN json_type(json_extract(elem, '$."etl_id"')) = 'VARCHAR' THEN json_extract_string(elem, '$."etl_id"') END AS etl_id,
       CASE WHEN json_type(json_extract(elem, '$."msg_id"')) = 'VARCHAR' THEN json_extract_string(elem, '$."msg_id"') END AS msg_id,
       CASE WHEN json_type(json_extract(elem, '$."timestamp"')) = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(elem, '$."timestamp"'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]{1,6})?)?')
              THEN CAST(try_strptime(CASE WHEN regexp_full_match(json_extract_string(elem, '$."timestamp"'), '.*\.[0-9]+') THEN json_extract_string(elem, '$."timestamp"')
                                     WHEN regexp_full_match(json_extract_string(elem, '$."timestamp"'), '.*T.*') THEN json_extract_string(elem, '$."timestamp"') || '.0'
                                     ELSE json_extract_string(elem, '$."timestamp"') || 'T0:0:0.0' END, '%Y-%m-%dT%H:%M:%S.%f') AS TIMESTAMP) END END AS "timestamp",
       CASE WHEN json_type(json_extract(elem, '$."game_token"')) = 'VARCHAR' THEN json_extract_string(elem, '$."game_token"') END AS game_token,
       CASE WHEN json_type(json_extract(elem, '$."user_token"')) = 'VARCHAR' THEN json_extract_string(elem, '$."user_token"') END AS user_token,
       CASE WHEN json_type(json_extract(elem, '$."superhero_id"')) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(elem, '$."superhero_id"') AS BIGINT) END AS superhero_id,
       CASE WHEN json_type(json_extract(elem, '$."superhero_attack"')) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(elem, '$."superhero_attack"') AS BIGINT) END AS superhero_attack,
       CASE WHEN json_type(json_extract(elem, '$."superhero_health"')) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(elem, '$."superhero_health"') AS BIGINT) END AS superhero_health
FROM elems WHERE json_type(elem) = 'OBJECT'
