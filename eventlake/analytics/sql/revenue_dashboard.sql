WITH gold AS {{gold_minutes}}, axis AS (
    SELECT midnight + to_minutes(step) AS metric_minute
    FROM (SELECT DISTINCT metric_minute::DATE::TIMESTAMP AS midnight FROM gold), range(1440) AS steps (step)
), filled AS (
    SELECT metric_minute, coalesce(COLUMNS(* EXCLUDE (metric_minute)), 0)
    FROM (SELECT * FROM axis LEFT JOIN gold USING (metric_minute))
)
SELECT *, sum(gross_revenue) OVER (PARTITION BY metric_minute::DATE ORDER BY metric_minute) AS day_revenue_so_far
FROM filled
