-- The days that a run puts into the calendar.
SELECT CAST(strftime(moment, '%Y%m%d') AS BIGINT) AS date_key, CAST(moment AS DATE) AS full_date
FROM generate_series($as_of - INTERVAL 18 MONTH, $as_of + INTERVAL 95 DAY, INTERVAL 1 DAY) AS days (moment)
