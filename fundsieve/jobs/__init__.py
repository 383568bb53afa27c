"""Jobs that run the plans and persist their results to a warehouse."""
