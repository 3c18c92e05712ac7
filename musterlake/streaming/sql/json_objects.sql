-- Each JSON line, with "object" filled if it is one complete object.
SELECT *, CASE WHEN json_valid(line) THEN if(json_type(line) = 'OBJECT', line, NULL) END AS object
FROM {{uploaded_lines(json_drops)}}
