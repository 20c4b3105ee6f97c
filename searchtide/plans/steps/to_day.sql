SELECT search_id, ts::DATE AS search_day, received_at::DATE AS arrival_day FROM searches
