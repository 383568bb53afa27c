SELECT 'kpi_alert_funnel' AS view_name, count(*) AS row_count FROM kpi_alert_funnel
UNION ALL SELECT 'kpi_sla_compliance', count(*) FROM kpi_sla_compliance
UNION ALL SELECT 'kpi_disposition_breakdown', count(*) FROM kpi_disposition_breakdown
UNION ALL SELECT 'kpi_rule_performance', count(*) FROM kpi_rule_performance
UNION ALL SELECT 'kpi_structuring_hit_rate', count(*) FROM kpi_structuring_hit_rate
UNION ALL SELECT 'kpi_geo_risk_summary', count(*) FROM kpi_geo_risk_summary
UNION ALL SELECT 'kpi_geo_region_summary', count(*) FROM kpi_geo_region_summary
UNION ALL SELECT 'kpi_segment_concentration', count(*) FROM kpi_segment_concentration
UNION ALL SELECT 'kpi_new_account_alert_rate', count(*) FROM kpi_new_account_alert_rate
UNION ALL SELECT 'kpi_account_structuring_flag', count(*) FROM kpi_account_structuring_flag
UNION ALL SELECT 'kpi_alert_pep_flag', count(*) FROM kpi_alert_pep_flag
UNION ALL SELECT 'kpi_account_alert_rate', count(*) FROM kpi_account_alert_rate
