WITH windows AS (
    SELECT *, unnest([24, 48, 72, 120, 168]) AS hours
    FROM (SELECT rule_id, unnest(['debit', 'credit']) AS direction FROM rule_editions
          WHERE edition = 'current' AND status = 'usable' AND rule_type = 'structuring')
), counted AS (
    SELECT rule_id, direction, hours, account_id,
           count(*) OVER (PARTITION BY rule_id, direction, hours, account_id
                          ORDER BY happened RANGE to_hours(hours) PRECEDING) AS cluster_count
    FROM windows JOIN banded_postings USING (rule_id, direction)
    WHERE edition = 'current'
)
SELECT rule_id, direction, hours AS window_hrs, min_count,
       count(*) FILTER (cluster_count >= min_count) AS qualifying_rows,
       count(DISTINCT account_id) FILTER (cluster_count >= min_count) AS account_count
FROM (SELECT *, unnest([2, 3, 4, 5]) AS min_count FROM windows) LEFT JOIN counted USING (rule_id, direction, hours)
GROUP BY ALL
