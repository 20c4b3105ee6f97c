SELECT * FROM {{completed_breakdowns}} WHERE NOT was_filled
