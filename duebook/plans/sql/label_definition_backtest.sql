WITH ages AS (
    SELECT loan_id, mob, max(dpd) AS dpd FROM ${completed_loans} GROUP BY loan_id, mob
), verdicts AS (
    SELECT
        dpd_threshold,
        label_mob,
        coalesce(early.dpd >= dpd_threshold, false) AS labelled,
        coalesce(late.dpd >= 30, false) AS actual
    FROM ${definition_pairs}
    JOIN ages AS early ON early.mob = label_mob
    JOIN ages AS late ON late.loan_id = early.loan_id AND late.mob = 10
)
SELECT
    dpd_threshold,
    label_mob,
    count(*) FILTER (labelled AND actual) AS true_bad,
    count(*) FILTER (labelled AND NOT actual) AS false_bad,
    count(*) FILTER (NOT labelled AND actual) AS missed_bad,
    count(*) FILTER (NOT labelled AND NOT actual) AS true_good,
    true_bad / nullif(true_bad + false_bad, 0) AS label_precision,
    true_bad / nullif(true_bad + missed_bad, 0) AS label_recall
FROM ${definition_pairs} LEFT JOIN verdicts USING (dpd_threshold, label_mob)
GROUP BY dpd_threshold, label_mob
