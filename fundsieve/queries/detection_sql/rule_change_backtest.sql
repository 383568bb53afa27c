WITH sides AS (
    SELECT rule_id, bool_or(edition = 'current') AS before, bool_or(edition = 'merged') AS after,
           bool_or(disposition = 'sar_filed') AS reported
    FROM hits_by_edition LEFT JOIN latest_reviews USING (transaction_id)
    GROUP BY rule_id, account_id, transaction_id
)
SELECT rule_id, count(*) FILTER (before) AS current_hits, count(*) FILTER (after) AS revised_hits,
       count(*) FILTER (after > before) AS added_hits, count(*) FILTER (after < before) AS dropped_hits,
       count(*) FILTER (after > before AND reported) AS added_sars,
       count(*) FILTER (after < before AND reported) AS dropped_sars
FROM dim_rule_upsert LEFT JOIN sides USING (rule_id)
GROUP BY rule_id
