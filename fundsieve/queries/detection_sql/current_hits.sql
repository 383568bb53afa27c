-- The hits of the rules in force.
SELECT h.* RENAME (happened AS alert_date), rule_type, severity
FROM hits_by_edition h JOIN rule_editions USING (edition, rule_id)
WHERE edition = 'current'
