SELECT * EXCLUDE (disposition, disposition_date) FROM alert_dispositions
