-- uses: table_widths, export_records
SELECT tabla, fields[1] AS id,
    array_to_string([coalesce(f, '') FOR f IN list_resize(fields, width)], '|') AS field_values
FROM export_records JOIN table_widths USING (tabla)
