-- uses: origin_wide_table as wide, trusted_reports
SELECT * FROM trusted_reports
