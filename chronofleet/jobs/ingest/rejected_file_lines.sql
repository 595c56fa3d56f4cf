SELECT source, file_name, line_no, reason,
       CASE WHEN reason = 'missing_field' THEN array_to_string(absent, ',') END AS missing_fields,
       line_text
FROM checked_lines
WHERE reason IS NOT NULL
