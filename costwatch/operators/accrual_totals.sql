SELECT project_id, cost_code,
       count(accrual_id) AS accrual_count,
       sum(accrued_amount) AS total_accrued
FROM ac
GROUP BY project_id, cost_code
