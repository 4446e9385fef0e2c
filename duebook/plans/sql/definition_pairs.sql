-- The distinct complete label definitions that were asked for.
SELECT DISTINCT dpd_threshold, label_mob
FROM label_definitions
WHERE dpd_threshold IS NOT NULL AND label_mob IS NOT NULL
