-- The sales at a positive price of exactly one house or flat, whose built area is positive.
WITH homes AS (
    SELECT * FROM rel_bien
    WHERE code_type_local IN ('1', '2')
    QUALIFY count(*) OVER (PARTITION BY id_mutation) = 1
)
SELECT sale.*, code_type_local, surface_reelle_bati,
       valeur_fonciere::DOUBLE / surface_reelle_bati AS m2_price
FROM rel_mutation AS sale
JOIN homes USING (id_mutation)
WHERE valeur_fonciere > 0 AND surface_reelle_bati > 0
