-- uses: archive_lines, archive_cells
WITH presence AS (
    SELECT lower(header) AS column_name, count(DISTINCT file_path) AS files,
        min(partition_0) AS first_season, max(partition_0) AS last_season
    FROM (SELECT file_path, partition_0, unnest(fields) AS header FROM archive_lines WHERE line_no = 1)
    GROUP BY ALL
), counted AS (
    SELECT
        presence.*,
        count(*) FILTER (cell = '') AS empty_values,
        count(*) FILTER (regexp_full_match(cell, '-?(0|[1-9][0-9]*)')) AS whole_values,
        count(*) FILTER (regexp_full_match(cell, '-?(0|[1-9][0-9]*)\.[0-9]+')) AS decimal_values,
        count(*) FILTER (NOT regexp_full_match(cell, '(-?(0|[1-9][0-9]*)(\.[0-9]+)?)?')) AS text_values
    FROM presence
    LEFT JOIN archive_cells USING (column_name)
    GROUP BY ALL
)
SELECT *, CASE
    WHEN text_values > 0 OR whole_values + decimal_values = 0 THEN 'string'
    WHEN decimal_values > 0 THEN 'double'
    ELSE 'bigint' END AS inferred_type
FROM counted
