-- Broker keys holding at least 1% of keyed rows, their row count and the partition holding most of them.
WITH keyed AS (SELECT "key", "partition" FROM buffer_meta WHERE "key" IS NOT NULL),
per AS (SELECT "key", "partition", COUNT(*) AS n FROM keyed GROUP BY 1, 2),
per_key AS (
  SELECT "key", SUM(n) AS records, arg_max("partition", (n, -"partition")) AS top FROM per GROUP BY "key"
)
SELECT "key", CAST(records AS BIGINT) AS records_approx, top AS "partition"
FROM per_key WHERE records >= 0.01 * (SELECT COUNT(*) FROM keyed)
