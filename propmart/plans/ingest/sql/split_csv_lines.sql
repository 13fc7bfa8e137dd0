-- Each archived line with its fields, null if its quoting is broken, and its file's header fields.
WITH marked AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header FROM csv_lines
), texts AS (
    SELECT *, if(is_header AND line_text[1] = chr(65279), line_text[2:], line_text) AS text
    FROM marked
), pieces AS (
    SELECT *, regexp_extract_all(text || ',', '("([^"]|"")*"|[^",][^,]*|),') AS pieces FROM texts
), split AS (
    SELECT file_name, line_no, is_header, text,
           CASE WHEN text != '' AND array_to_string(pieces, '') = text || ','
                THEN [if(piece[1] = '"', replace(piece[2:-3], '""', '"'), left(piece, -1))
                      FOR piece IN pieces] END AS fields
    FROM pieces
)
SELECT line.*, coalesce(header.fields, []) AS names
FROM split AS line JOIN split AS header ON header.file_name = line.file_name AND header.is_header
