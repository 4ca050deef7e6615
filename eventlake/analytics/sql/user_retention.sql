WITH silver AS {{silver_events}}, cohorts AS (
    SELECT user_id, min(event_time)::DATE AS cohort_date,
           count(*) OVER (PARTITION BY min(event_time)::DATE) AS cohort_users
    FROM silver
    GROUP BY user_id
)
SELECT cohort_date, (event_time::DATE - cohort_date)::INTEGER AS day_number, cohort_users,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'order_paid') AS paying_users,
       count(DISTINCT user_id) / cohort_users AS retention
FROM silver JOIN cohorts USING (user_id)
GROUP BY cohort_date, day_number, cohort_users
