WITH RECURSIVE links AS (
    SELECT id_parcelle, ancien_id_parcelle FROM rel_parcelle WHERE ancien_id_parcelle IS NOT NULL
), walks (start, reached, visited) AS (
    SELECT id_parcelle, ancien_id_parcelle, [id_parcelle] FROM links
    UNION ALL
    SELECT start, ancien_id_parcelle, visited || [reached]
    FROM walks JOIN links ON id_parcelle = reached
    WHERE NOT list_contains(visited, reached)
), ends AS (
    SELECT * FROM walks ANTI JOIN links ON id_parcelle = reached
)
SELECT id_parcelle, reached AS origin_id, len(visited)::INT AS link_count, reached IS NULL AS loops
FROM links LEFT JOIN ends ON start = id_parcelle
