SELECT rule_id,
       if(revised.rule_id IS NULL, known.rule_name, revised.rule_name) AS rule_name,
       if(known.rule_id IS NULL, revised.rule_type, known.rule_type) AS rule_type,
       if(revised.rule_id IS NULL, known.threshold_params, revised.threshold_params) AS threshold_params,
       if(known.rule_id IS NULL, 2, 1) AS inserted_run
FROM raw_rule known FULL JOIN raw_rule_revision revised USING (rule_id)
