-- uses: clean_rows
WITH RECURSIVE sold AS (
    SELECT DISTINCT id_mutation, id_parcelle FROM clean_rows
    WHERE id_mutation IS NOT NULL AND id_parcelle IS NOT NULL
), ties AS (
    SELECT DISTINCT a.id_parcelle AS one, b.id_parcelle AS other
    FROM sold AS a JOIN sold AS b USING (id_mutation)
), reachable (id_parcelle, reached) AS (
    SELECT one, other FROM ties
    UNION
    SELECT id_parcelle, other FROM reachable JOIN ties ON one = reached
), members AS (
    SELECT id_parcelle, min(reached) AS assembly_id, count(*) AS parcel_count
    FROM reachable
    GROUP BY ALL
), sales AS (
    SELECT assembly_id, count(DISTINCT id_mutation) AS sale_count
    FROM members JOIN sold USING (id_parcelle)
    GROUP BY ALL
)
SELECT members.*, sale_count FROM members JOIN sales USING (assembly_id) WHERE parcel_count > 1
