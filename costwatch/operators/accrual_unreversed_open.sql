SELECT accrual_id, project_id, cost_code, vendor_id, accrual_month, reversal_month,
       round(CAST(accrued_amount AS DECIMAL(30,2)) * 0.0000001, 4) AS accrued_amount_cr,
       accrual_reason,
       CAST({as_of} - reversal_month AS INTEGER) AS days_past_reversal
FROM ac
WHERE reversal_month < {as_of}
