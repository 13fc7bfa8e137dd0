-- uses: load_sales, load_parcels, load_communes, load_properties, load_parcel_land_uses
WITH sales AS (
    SELECT code_departement, valeur_fonciere,
           (SELECT count(*) FROM load_properties
            WHERE id_mutation = sale.id_mutation) AS properties,
           (SELECT count(*) FROM load_parcel_land_uses
            WHERE id_parcelle = sale.id_parcelle) AS uses,
           (SELECT count(DISTINCT [adresse_numero, adresse_suffixe, adresse_code_voie])
            FROM load_sales WHERE id_parcelle = sale.id_parcelle) AS addresses
    FROM load_sales AS sale
    JOIN load_parcels USING (id_parcelle)
    JOIN load_communes USING (code_commune)
)
SELECT code_departement, count(*) AS sale_count, sum(properties)::BIGINT AS property_count,
       sum(addresses * greatest(properties, 1) * greatest(uses, 1))::BIGINT AS fact_rows,
       sum(valeur_fonciere)::DECIMAL(25, 2) AS total_value, avg(valeur_fonciere) AS mean_value,
       row_number() OVER (ORDER BY sum(valeur_fonciere) DESC NULLS LAST, code_departement)::INT
           AS value_rank
FROM sales
GROUP BY code_departement
