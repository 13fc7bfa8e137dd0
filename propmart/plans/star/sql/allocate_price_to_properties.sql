WITH weighed AS (
    SELECT id_mutation, id_bien, code_type_local, (valeur_fonciere * 100)::HUGEINT AS cents,
           if(max(surface_reelle_bati) OVER (PARTITION BY id_mutation) > 0,
              greatest(surface_reelle_bati, 0), 1) AS weight
    FROM rel_mutation LEFT JOIN rel_bien USING (id_mutation)
), running AS (
    SELECT *, sum(weight) OVER (PARTITION BY id_mutation) AS whole,
           sum(weight) OVER (PARTITION BY id_mutation ORDER BY id_bien) AS so_far,
           sign(cents) * ((2 * abs(cents) * so_far + whole) // (2 * whole)) AS amount
    FROM weighed
)
SELECT id_mutation, id_bien, code_type_local,
       ((amount - lag(amount, 1, 0) OVER (PARTITION BY id_mutation ORDER BY id_bien))::BIGINT
        * 0.01)::DECIMAL(15, 2) AS allocated_value
FROM running
