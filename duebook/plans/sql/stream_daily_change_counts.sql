SELECT
    CAST(changed_at AS DATE) AS change_day,
    count(*) AS change_count,
    count(*) FILTER (is_deleted) AS deletions,
    count(*) FILTER (CAST(changed_at AS DATE) - snapshot_date > 31) AS backdated
FROM ${silver_changes}
GROUP BY change_day
