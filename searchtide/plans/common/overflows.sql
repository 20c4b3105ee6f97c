-- Whether a wide row has a score outside smallint.
coalesce(list_min({{score_list}}) < -32768 OR list_max({{score_list}}) > 32767, false)
