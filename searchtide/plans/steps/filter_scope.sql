SELECT * FROM searches WHERE geo = 'AR' AND category = 396
