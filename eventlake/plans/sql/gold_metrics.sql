-- One row per minute and additive gold figure.
UNPIVOT (
    SELECT metric_minute, COLUMNS(* EXCLUDE (metric_minute, cancellation_rate))::DECIMAL(38, 2)
    FROM {{gold_minutes}}
) ON COLUMNS(* EXCLUDE (metric_minute)) INTO NAME metric VALUE figure
