SELECT invoice_number, project_id, cost_code, vendor_id,
       round(CAST(invoice_amount AS DECIMAL(30,2)) * 0.0000001, 4) AS invoice_amount_cr,
       invoice_date, due_date,
       CAST({as_of} - due_date AS INTEGER) AS days_overdue,
       CASE WHEN {as_of} - due_date <= 30 THEN '0-30 days'
            WHEN {as_of} - due_date <= 60 THEN '31-60 days'
            WHEN {as_of} - due_date <= 90 THEN '61-90 days'
            ELSE '90+ days' END AS aging_bucket
FROM vi
WHERE payment_status = 'Unpaid' AND due_date < {as_of}
