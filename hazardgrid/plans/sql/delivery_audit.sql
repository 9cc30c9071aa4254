-- uses: delivered_fields
SELECT
    file_name,
    status,
    header_fields,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND line_fields < header_fields) AS short_lines,
    count(*) FILTER (is_data AND line_fields > header_fields) AS long_lines,
    count(*) FILTER (
        is_data AND status = 'read' AND required[3] = '1'
        AND regexp_full_match(required[1] || required[2], '[0-9.eE+ -]*')
        AND try_cast(required[1] AS DOUBLE) BETWEEN 21.5 AND 26.5
        AND try_cast(required[2] AS DOUBLE) BETWEEN 119 AND 122.5
    ) AS accidents
FROM delivered_fields
GROUP BY ALL
