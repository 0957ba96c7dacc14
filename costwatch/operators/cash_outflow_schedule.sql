SELECT project_id, month,
       CAST(coalesce(sum(u), 0) AS DECIMAL(38,2)) AS unpaid_due,
       CAST(coalesce(sum(r), 0) AS DECIMAL(38,2)) AS accrual_reversals,
       CAST(coalesce(sum(u), 0) + coalesce(sum(r), 0) AS DECIMAL(38,2)) AS total_outflow
FROM (
  SELECT project_id,
         CAST(date_trunc('month', CASE WHEN due_date IS NULL OR due_date < {as_of} THEN {as_of} ELSE due_date END) AS DATE) AS month,
         invoice_amount AS u, NULL AS r
  FROM vi WHERE payment_status = 'Unpaid' AND project_id IS NOT NULL
  UNION ALL
  SELECT project_id, CAST(date_trunc('month', reversal_month) AS DATE), NULL, accrued_amount
  FROM ac WHERE reversal_month > {as_of} AND project_id IS NOT NULL
)
GROUP BY project_id, month
