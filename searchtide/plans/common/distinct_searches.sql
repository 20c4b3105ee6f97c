-- The log without its copies.
SELECT DISTINCT *, ts::DATE AS search_day FROM searches
