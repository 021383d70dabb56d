, listed AS (SELECT file_path, line_number, line, modified_at, count(*) AS n FROM archived_event_lines GROUP BY ALL),
files AS (
  SELECT file_path, max(n) AS listings, count(DISTINCT line_number) AS lines, min(modified_at) AS modified_at,
         string_agg(DISTINCT line_number || chr(1) || line, chr(2) ORDER BY line_number || chr(1) || line) AS content
  FROM listed GROUP BY file_path
), groups AS (
  SELECT content, count(*) AS copies, arg_min(file_path, (modified_at, file_path)) AS original FROM files GROUP BY content
)
SELECT f.file_path, f.listings, f.lines, g.original
FROM files f JOIN groups g USING (content) WHERE f.listings > 1 OR g.copies > 1
