WITH RECURSIVE holdings AS (
    SELECT loan_id, customer_id, bool_or(dpd >= 30) AS bad
    FROM ${silver_backfill}
    WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY loan_id, customer_id
), links AS (
    SELECT DISTINCT one.customer_id, other.customer_id AS partner
    FROM holdings AS one JOIN holdings AS other USING (loan_id)
), reached AS (
    SELECT customer_id, min(partner) AS origin FROM links GROUP BY customer_id
    UNION
    SELECT partner, origin FROM reached JOIN links USING (customer_id) WHERE origin < partner
), members AS (
    SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id
), sizes AS (
    SELECT
        group_id,
        count(DISTINCT customer_id) AS group_size,
        count(DISTINCT loan_id) AS group_loans,
        count(DISTINCT loan_id) FILTER (bad) AS group_bad_loans
    FROM members JOIN holdings USING (customer_id)
    GROUP BY group_id
)
SELECT * FROM members JOIN sizes USING (group_id)
