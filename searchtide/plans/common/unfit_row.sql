-- Whether a row of the stacked histories does not fit columns whose widths count UTF-16 units.
{{overflows}} OR list_bool_or([
    coalesce(length(regexp_replace(field.text, '[\x{10000}-\x{10FFFF}]', '..', 'g')) > field.width, false)
    FOR field IN [
        {'text': period_label, 'width': if(dataset = 'date', 10, 20)},
        {'text': geoname, 'width': 50},
        {'text': geocode, 'width': 4}
    ]
])
