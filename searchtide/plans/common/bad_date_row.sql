-- Whether a by-date row cannot be stored.
{{overflows}} OR coalesce(length(score_date) > 10, false)
