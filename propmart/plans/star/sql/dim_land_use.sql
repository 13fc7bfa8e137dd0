SELECT row_number() OVER (ORDER BY code_nature_culture) AS id_nature_culture, *
FROM rel_nature_culture
