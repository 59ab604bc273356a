-- The 20 code locations most named by error stack traces per week.
WITH logs AS (
  SELECT DISTINCT etl_id, msg_id, level, "timestamp", name, log_message FROM log_meta
), lines AS (
  SELECT CAST(date_trunc('week', "timestamp") AS DATE) AS week, unnest(string_split(log_message, chr(10))) AS line
  FROM logs WHERE "timestamp" IS NOT NULL AND upper(regexp_replace(level, '^\s+|\s+$', '', 'g')) IN ('ERROR', 'CRITICAL')
), hits AS (
  SELECT week, regexp_extract(line, 'File "([^"]+)", line ([0-9]+), in \S', 1) || ':' ||
               regexp_extract(line, 'File "([^"]+)", line ([0-9]+), in \S', 2) AS location
  FROM lines WHERE regexp_matches(line, 'File "([^"]+)", line ([0-9]+), in \S')
), counted AS (SELECT week, location, COUNT(*) AS occurrences FROM hits GROUP BY 1, 2)
SELECT week, location, occurrences, rank FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY week ORDER BY occurrences DESC, location) AS INTEGER) AS rank FROM counted)
WHERE rank <= 20
