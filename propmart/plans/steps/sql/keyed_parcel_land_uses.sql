SELECT row_number() OVER (ORDER BY id_parcelle, code_nature_culture) AS id_usage, *
FROM rel_parcelle_culture
