-- The rules as they are, as the revised file has them, and as they would be after merging that file.
WITH editions AS (
    SELECT 'current' AS edition, rule_id, rule_type, threshold_params FROM raw_rule
    UNION ALL SELECT 'revision', rule_id, rule_type, threshold_params FROM raw_rule_revision
    UNION ALL SELECT 'merged', rule_id, rule_type, threshold_params FROM dim_rule_upsert
), objects AS (
    SELECT *, TRY_CAST(threshold_params AS JSON) AS parsed, coalesce(json_type(parsed) = 'OBJECT', false) AS is_object
    FROM editions
), numbers AS (
    SELECT *,
           [if(json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (v ->> '$') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)',
               v ->> '$', NULL)
            FOR v IN json_extract(parsed, ['min_amt', 'max_amt', 'window_hrs', 'min_count', 'window_days',
                                           'min_pct_outbound'])] AS texts,
           TRY_CAST(texts AS DECIMAL(38, 0)[]) AS whole
    FROM objects
)
SELECT edition, rule_id, rule_type,
       coalesce(MAP {'structuring': 40, 'rapid_movement': 35, 'high_risk_country': 20, 'ctr_threshold': 15}[rule_type],
                10) AS severity,
       whole[1] AS min_amt, whole[2] AS max_amt, whole[3] AS window_hrs, whole[4] AS min_count,
       whole[5] AS window_days, CAST(texts[6] AS DOUBLE) AS min_pct_outbound,
       CASE WHEN severity = 10 THEN 'unknown_type'
            WHEN NOT is_object THEN 'bad_json'
            WHEN min_amt IS NULL
                OR rule_type = 'structuring' AND max_amt + window_hrs + min_count IS NULL
                OR rule_type = 'rapid_movement' AND window_days + min_pct_outbound IS NULL THEN 'missing_parameter'
            ELSE 'usable'
       END AS status
FROM numbers
