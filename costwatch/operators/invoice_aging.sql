SELECT i.project_id, m.project_name, i.invoice_number, i.vendor_id, i.invoice_amount,
       round(CAST(i.invoice_amount AS DECIMAL(30,2)) * 0.0000001, 4) AS invoice_amount_cr,
       i.invoice_date, i.due_date,
       CAST({as_of} - i.due_date AS INTEGER) AS days_overdue,
       CASE WHEN {as_of} - i.due_date <= 0 THEN 'Not Yet Due'
            WHEN {as_of} - i.due_date <= 30 THEN '0-30 Days'
            WHEN {as_of} - i.due_date <= 60 THEN '31-60 Days'
            WHEN {as_of} - i.due_date <= 90 THEN '61-90 Days'
            ELSE '90+ Days' END AS aging_bucket
FROM vi i JOIN pm m ON m.project_id = i.project_id
WHERE i.payment_status = 'Unpaid'
