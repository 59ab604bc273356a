-- Landed log rows with their landing date, over the whole landed range.
SELECT etl_id, msg_id, level, "timestamp", name, log_message, CAST(strptime(regexp_extract(source_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE) AS landing_date
FROM log_meta WHERE CAST(strptime(regexp_extract(source_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE) IS NOT NULL
