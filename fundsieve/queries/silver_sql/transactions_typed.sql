SELECT * EXCLUDE (is_at_branch) FROM typed_postings WHERE NOT is_at_branch
