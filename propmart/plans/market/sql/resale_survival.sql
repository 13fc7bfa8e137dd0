-- uses: home_histories
WITH holdings AS (
    SELECT code_type_local, next_date,
           ((coalesce(next_date, (SELECT max(date_mutation) FROM rel_mutation)) - date_mutation)
            // 365)::INT AS years_held
    FROM home_histories
), years AS (
    SELECT code_type_local, years_held,
           sum(count(*)) OVER (PARTITION BY code_type_local ORDER BY years_held DESC)::BIGINT
               AS at_risk,
           count(next_date) AS resold, count(*) - count(next_date) AS censored
    FROM holdings
    GROUP BY code_type_local, years_held
)
SELECT *, product(1 - resold / at_risk) OVER (PARTITION BY code_type_local ORDER BY years_held)
           AS survival
FROM years
