"""How files are listed and split into fields, stated in DuckDB SQL. The tests compare the two."""

CSV_MANIFEST = r"""
SELECT file_path, split_part(string_split(file_path, '/')[-1], '.', 1) AS file_name,
       'csv' AS extension, strlen(content) AS size_bytes,
       date_trunc('minute', modified_at) AS modified_minute
FROM landed_files WHERE file_path LIKE '%.csv'"""

# Defines csv_headers (file_path, modified_at, names) and csv_records (file_path, names, line_no,
# line, fields) over the landed CSV files.
CSV_FIELDS = r"""
csv_files AS (
    SELECT file_path, modified_at,
           string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM landed_files WHERE file_path LIKE '%.csv'
), csv_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM csv_files)
    WHERE line <> ''
), csv_headers AS (
    SELECT file_path, modified_at,
           coalesce([coalesce(trim(f, ' '), '') FOR f IN fields], []) AS names
    FROM csv_files LEFT JOIN (FROM csv_lines WHERE is_header) USING (file_path)
), csv_records AS (
    SELECT file_path, [lower(name) FOR name IN names] AS names, line_no, line, fields
    FROM csv_lines JOIN csv_headers USING (file_path) WHERE NOT is_header
)"""
