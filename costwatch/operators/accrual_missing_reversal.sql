SELECT accrual_id, project_id, cost_code, vendor_id, accrual_month, accrual_reason,
       round(CAST(accrued_amount AS DECIMAL(30,2)) * 0.0000001, 4) AS accrued_amount_cr
FROM ac
WHERE reversal_month IS NULL
