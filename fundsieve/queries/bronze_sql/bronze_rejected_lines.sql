SELECT file_path, feed, line_text, reason
FROM landed_records
WHERE is_record AND reason IS NOT NULL
