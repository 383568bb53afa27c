SELECT country_standardized AS country FROM silver_watchlist GROUP BY ALL
