SELECT * EXCLUDE (customer_id, country) FROM described_alerts
