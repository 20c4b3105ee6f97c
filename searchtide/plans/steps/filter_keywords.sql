SELECT * FROM searches WHERE keyword IN {{tracked_keywords}}
