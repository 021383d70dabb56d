SELECT file_path, line_number,
       CASE WHEN trim(line, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'blank' ELSE reason END AS reason
FROM lines
