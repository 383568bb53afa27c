"""The gold star schema: dimensions, facts, exclusion logs and the KPI views over them."""
