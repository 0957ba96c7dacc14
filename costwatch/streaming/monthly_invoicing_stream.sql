SELECT project_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       CAST(coalesce(sum(invoice_amount), 0) AS DECIMAL(38,2)) AS invoiced_amount,
       count(*) AS invoice_rows
FROM vi
WHERE project_id IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY 1, 2
