SELECT
    entity, column_name, count(trimmed) AS row_count,
    count(*) FILTER (trimmed = '') AS blank_count, count(trimmed) - count(written) AS null_count
FROM column_rules LEFT JOIN raw_cells USING (entity, column_name)
GROUP BY ALL
