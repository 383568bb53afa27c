SELECT entity_name_standardized, country_standardized, program
FROM silver_watchlist ANTI JOIN dim_geography ON country = country_standardized
