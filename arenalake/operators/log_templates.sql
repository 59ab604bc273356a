SELECT name, template, count(*) AS lines,
  count(*) FILTER (upper(regexp_replace(level, '^\s+|\s+$', '', 'g')) IN ('ERROR', 'CRITICAL')) AS errors,
  min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM (
  SELECT *, array_to_string(list_transform(
    list_filter(string_split_regex(split_part(log_message, chr(10), 1), '[ \t\r]+'), lambda w: w <> ''),
    lambda w: CASE WHEN regexp_matches(w, '[0-9]') THEN '*' ELSE w END), ' ') AS template
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM log_meta) WHERE log_message IS NOT NULL)
GROUP BY name, template
