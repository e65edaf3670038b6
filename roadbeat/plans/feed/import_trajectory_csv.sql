WITH split AS (
    SELECT file_name, line_no, line, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: nullif(
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, ''
        )
    ) AS fields
    FROM trajectory_lines
),
body AS (
    SELECT lines.file_name, lines.line_no, len(lines.fields) = len(header.fields) AS complete,
        CASE WHEN header.line LIKE ',%' THEN lines.fields[2:] ELSE lines.fields END AS f
    FROM split lines JOIN split header ON header.file_name = lines.file_name AND header.line_no = 1
    WHERE lines.line_no <> 1 AND lines.line <> ''
),
judged AS (
    SELECT *, CASE
        WHEN NOT complete THEN 'field_count'
        WHEN NOT regexp_full_match(f[2], '[+-]?\d+') OR NOT regexp_full_match(f[5], '[+-]?\d+')
            OR (f[2] IS NOT NULL AND try_cast(f[2] AS INTEGER) IS NULL)
            OR (f[5] IS NOT NULL AND try_cast(f[5] AS BIGINT) IS NULL)
            OR list_bool_or([
                field IS NOT NULL AND NOT coalesce(isfinite(try_cast(field AS DOUBLE)), false)
                FOR field IN f[7:9]
            ]) THEN 'bad_number'
        WHEN f[1] IS NULL OR f[5] IS NULL THEN 'missing_field'
        ELSE 'ok'
    END AS status
    FROM body
)
SELECT file_name, line_no, status, ok[1] AS name, ok[2]::INTEGER AS dn, ok[3] AS orig,
    ok[4] AS dest, ok[5]::BIGINT AS t, ok[6] AS link,
    ok[7]::DOUBLE AS x, ok[8]::DOUBLE AS s, ok[9]::DOUBLE AS v
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS ok FROM judged)
