-- uses: clean_rows
-- DuckDB's edit distance counts bytes, so each pair is first respelled in one-byte characters.
WITH names AS (
    SELECT code_commune, lower(adresse_nom_voie) AS name, count(*) AS uses
    FROM clean_rows
    GROUP BY ALL
), pairs AS (
    SELECT a.code_commune, a.name AS name_a, b.name AS name_b,
           list_distinct(string_split(a.name || b.name, '')) AS alphabet,
           [array_to_string([chr(list_position(alphabet, letter))
                             FOR letter IN string_split(text, '')], '')
            FOR text IN [a.name, b.name]] AS respelled,
           a.uses AS rows_a, b.uses AS rows_b
    FROM names AS a JOIN names AS b ON a.code_commune = b.code_commune AND a.name < b.name
    WHERE abs(length(a.name) - length(b.name)) <= 2
)
SELECT code_commune, name_a, name_b, levenshtein(respelled[1], respelled[2])::INT AS edit_distance,
       rows_a, rows_b
FROM pairs
WHERE edit_distance <= 2
