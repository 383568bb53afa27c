WITH regions (region, members) AS (
    VALUES ('North America', ['US', 'Canada', 'Mexico']),
           ('South America', ['Brazil', 'Venezuela']),
           ('Europe', ['UK', 'France', 'Germany', 'Netherlands', 'Russia']),
           ('Middle East', ['Iran', 'Syria', 'Yemen', 'Uae']),
           ('Asia', ['India', 'Pakistan', 'Afghanistan', 'Myanmar', 'Japan', 'Singapore', 'North Korea']),
           ('Africa', ['Nigeria']),
           ('Oceania', ['Australia'])
)
SELECT country, coalesce(region, 'Unmapped') AS region,
       coalesce(country IN (FROM high_risk_countries), false) AS is_high_risk_country,
       coalesce(country IN (FROM high_risk_countries), false) AS is_sanctioned_country
FROM (SELECT DISTINCT counterparty_country_standardized AS country FROM transactions_typed)
LEFT JOIN regions ON list_contains(members, country)
