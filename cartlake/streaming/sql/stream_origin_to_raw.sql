-- uses: table_widths, export_records
SELECT tabla, archivo, count(*) AS records, count(*) FILTER (len(fields) < width) AS short_records,
    count(*) FILTER (len(fields) > width) AS long_records,
    sum(list_count(fields[:width]))::BIGINT AS n_values
FROM export_records JOIN table_widths USING (tabla) GROUP BY ALL
