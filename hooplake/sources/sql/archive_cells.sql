-- uses: archive_lines
-- Every field of the sound data lines under its header name. Of equal names the first counts.
SELECT file_path, partition_0, partition_1, line_no, lower(header) AS column_name, arg_min(cell, place) AS cell
FROM (
    SELECT d.* EXCLUDE (fields), unnest(h.fields) AS header, unnest(d.fields) AS cell,
        generate_subscripts(d.fields, 1) AS place
    FROM archive_lines d
    JOIN archive_lines h ON h.file_path = d.file_path AND h.line_no = 1
    WHERE d.line_no > 1 AND len(d.fields) = len(h.fields)
)
GROUP BY ALL
