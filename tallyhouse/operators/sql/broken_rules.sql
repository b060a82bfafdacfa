-- One row per raw row and rule that it breaks.
SELECT *, CASE
    WHEN trimmed = '' THEN CASE WHEN required THEN 'missing_required' END
    WHEN NOT list_contains(allowed, trimmed) THEN 'invalid_enum'
    WHEN NOT CASE type_name
        WHEN 'integer' THEN regexp_full_match(trimmed, '[+-]?\d+') AND TRY_CAST(trimmed AS BIGINT) IS NOT NULL
        WHEN 'date' THEN regexp_full_match(trimmed, '\d{4}-\d\d-\d\d')
            AND coalesce(year(TRY_CAST(trimmed AS DATE)), 0) > 0
        WHEN 'timestamp' THEN coalesce(year(TRY_CAST(left(trimmed, 10) AS DATE)), 0) > 0 AND regexp_full_match(
            trimmed, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?'
        )
    END THEN 'invalid_type'
END AS rule_name
FROM raw_cells JOIN column_rules USING (entity, column_name)
WHERE rule_name IS NOT NULL
