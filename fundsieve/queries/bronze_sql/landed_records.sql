-- Every record of the landed feeds, with its fields and the reason for rejecting it, if any.
WITH feeds (feed, width, filled) AS (
    VALUES ('raw_customer', 12, [1, 12]), ('raw_account', 7, [1, 7]), ('raw_transactions', 12, [1, 2, 12]),
           ('raw_rule', 5, [1]), ('raw_watchlist', 6, [1])
), cut AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS pieces
    FROM (SELECT DISTINCT * FROM landed_lines) JOIN feeds ON starts_with(file_path, feed || '/')
), unquoted AS (
    SELECT *,
           [nullif(nullif(nullif(if(p[1] = '"', replace(p[2:-2], '""', '"'), p), ''), 'N/A'), 'NULL')
            FOR p IN pieces] AS fields
    FROM cut
)
SELECT file_path, feed, line_text, fields,
       line_no > 1 AND line_text <> '' AS is_record,
       CASE WHEN array_to_string(pieces, ',') <> line_text OR len(pieces) <> width THEN 'malformed'
            WHEN list_count(list_select(fields, filled)) < len(filled) THEN 'missing_value'
            WHEN len(filled) > 1 AND (
                strftime(try_strptime(fields[-1], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                    IS DISTINCT FROM (fields[-1])
                OR fields[-1] < '0001') THEN 'bad_load_timestamp'
       END AS reason
FROM unquoted
