SELECT watchlist_id, upper(trim(entity_name, ' ')) AS entity_name_standardized,
       lower(trim(entity_type, ' ')) AS entity_type, standard AS country_standardized,
       trim(program, ' ') AS program, day AS list_date
FROM raw_watchlist r
LEFT JOIN country_spellings place ON place.spelling = trim(country, ' ')
LEFT JOIN date_spellings listed ON listed.spelling = r.list_date
