-- Whether a by-region row cannot be stored.
{{overflows}} OR coalesce(length(geoname) > 50 OR length(geocode) > 4 OR length(mes) > 20, false)
