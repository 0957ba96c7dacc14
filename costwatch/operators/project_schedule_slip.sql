SELECT project_id, project_name, status, planned_end_date,
       coalesce(revised_end_date, planned_end_date) AS effective_end_date,
       CAST(coalesce(revised_end_date, planned_end_date) - planned_end_date AS INTEGER) AS slip_days,
       CAST(planned_end_date - planned_start_date AS INTEGER) AS planned_duration_days
FROM pm
WHERE planned_end_date IS NOT NULL
