-- Each band debit with the number of band debits in its window.
SELECT *,
       (SELECT count(*) FROM banded_postings near
        WHERE near.edition = own.edition AND near.rule_id = own.rule_id AND near.account_id = own.account_id
          AND near.direction = 'debit'
          AND near.happened BETWEEN own.happened - to_hours(own.window_hrs) AND own.happened) AS cluster_count
FROM banded_postings own
WHERE direction = 'debit'
