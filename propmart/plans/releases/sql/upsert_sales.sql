-- uses: usable_versions
WITH applied AS (
    SELECT * FROM usable_versions
    QUALIFY date_publication = max(date_publication) OVER (PARTITION BY id_mutation)
), differing AS (
    SELECT * EXCLUDE (date_publication) FROM applied EXCEPT SELECT * FROM rel_mutation
)
SELECT *,
       CASE WHEN id_mutation NOT IN (SELECT id_mutation FROM rel_mutation) THEN 'inserted'
            WHEN id_mutation IN (SELECT id_mutation FROM differing) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM applied
UNION ALL
SELECT *, NULL, 'unchanged' FROM rel_mutation ANTI JOIN applied USING (id_mutation)
