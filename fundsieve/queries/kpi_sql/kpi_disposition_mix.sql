WITH counted AS (
    SELECT count(*) AS alert_count, count(*) - count(disposition) AS open_count,
           count(*) FILTER (disposition = 'false_positive') AS false_positive_count,
           count(*) FILTER (disposition = 'true_positive') AS true_positive_count,
           count(*) FILTER (disposition = 'sar_filed') AS sar_count, nullif(count(disposition), 0) AS decided
    FROM alert_dispositions
)
SELECT * EXCLUDE (decided),
       CAST((20000 * false_positive_count + decided) // (2 * decided) * 0.01 AS DECIMAL(18, 2)) AS false_positive_pct,
       CAST((20000 * true_positive_count + decided) // (2 * decided) * 0.01 AS DECIMAL(18, 2)) AS true_positive_pct,
       CAST((20000 * sar_count + decided) // (2 * decided) * 0.01 AS DECIMAL(18, 2)) AS sar_pct,
       CAST((20000 * (decided - sar_count) + decided) // (2 * decided) * 0.01 AS DECIMAL(18, 2)) AS not_sar_pct
FROM counted
