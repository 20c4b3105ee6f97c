SELECT * FROM searches WHERE ts::DATE BETWEEN '2023-05-31' AND '2023-08-31'
