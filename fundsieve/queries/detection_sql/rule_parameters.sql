SELECT * FROM rule_editions WHERE edition <> 'merged'
