-- The shares only; the groups are learned.
SELECT account_id,
       count(*) FILTER (channel = 'ACH') / count(*) AS ach_share,
       count(*) FILTER (channel = 'CARD') / count(*) AS card_share,
       count(*) FILTER (channel = 'CASH') / count(*) AS cash_share,
       count(*) FILTER (channel = 'WIRE') / count(*) AS wire_share,
       count(*) FILTER (direction = 'credit') / count(*) AS credit_share
FROM transactions_typed
GROUP BY account_id
