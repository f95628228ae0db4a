-- Every line of the archived files with its unquoted fields, which are null if a quote is left open.
SELECT
    file_path,
    string_split(file_path, '/')[-3] AS partition_0,
    string_split(file_path, '/')[-2] AS partition_1,
    line_no,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"([^,"][^,]*)?|[^,"][^,]*)?,)+') THEN [
        CASE WHEN starts_with(field, '"')
            THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"', '\1'), '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"[^,]*|[^,]*),', 1)
    ] END AS fields
FROM (
    SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT file_path, regexp_split_to_array(regexp_replace(csv_text, '\r?\n\z', ''), '\r?\n') AS lines
        FROM gamelog_files
        WHERE csv_text <> '' AND regexp_matches(file_path, '/gamelogs/[^/]+/[^/]+/[^/]+\.csv\z')
    )
)
