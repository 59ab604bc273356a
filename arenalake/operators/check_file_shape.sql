-- Raw files whose body is not valid JSON or not a JSON array.
SELECT path, regexp_extract(path, '/raw/([^/]+)/', 1) AS table_name,
       CASE WHEN NOT json_valid(body) THEN 'unparsable' ELSE 'not_array' END AS problem
FROM raw_files
WHERE NOT json_valid(body) OR json_type(body::JSON) <> 'ARRAY'
