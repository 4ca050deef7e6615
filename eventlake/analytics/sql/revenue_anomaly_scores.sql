WITH gold AS {{gold_minutes}}, baselines AS (
    SELECT scored.metric_minute, scored.gross_revenue, coalesce(earlier.gross_revenue, 0) AS earlier_revenue
    FROM (SELECT *, metric_minute - to_minutes(unnest(range(1, 61))) AS earlier_minute FROM gold) AS scored
    LEFT JOIN gold AS earlier ON earlier.metric_minute = earlier_minute
)
SELECT metric_minute, gross_revenue, sum(earlier_revenue) AS previous_hour_revenue,
       CASE WHEN min(earlier_revenue) < max(earlier_revenue)
            THEN (gross_revenue - avg(earlier_revenue)) / stddev_pop(earlier_revenue) END AS z_score
FROM baselines
GROUP BY metric_minute, gross_revenue
