SELECT * FROM searches WHERE ts::DATE BETWEEN '2023-08-01' AND '2023-09-05'
