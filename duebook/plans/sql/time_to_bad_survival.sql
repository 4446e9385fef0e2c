WITH book AS (
    SELECT
        min(mob) AS entry_mob,
        coalesce(min(mob) FILTER (dpd >= 30), max(mob)) AS exit_mob,
        count(*) FILTER (dpd >= 30) > 0 AS bad
    FROM ${silver_backfill}
    WHERE loan_id IS NOT NULL AND mob >= 1
    GROUP BY loan_id
), steps AS (
    SELECT
        mob,
        count(*) AS at_risk,
        count(*) FILTER (exit_mob = mob AND bad) AS went_bad,
        count(*) FILTER (exit_mob = mob AND NOT bad) AS censored,
        went_bad / at_risk AS hazard
    FROM (SELECT DISTINCT exit_mob AS mob FROM book) JOIN book ON mob BETWEEN entry_mob AND exit_mob
    GROUP BY mob
)
SELECT *, product(1 - hazard) OVER (ORDER BY mob) AS survival FROM steps
