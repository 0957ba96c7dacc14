SELECT project_id, month, CAST(paid_amount AS DECIMAL(38,2)) AS paid_amount,
       CAST(sum(paid_amount) OVER (PARTITION BY project_id ORDER BY month) AS DECIMAL(38,2)) AS cumulative_paid
FROM (SELECT project_id, CAST(date_trunc('month', payment_date) AS DATE) AS month,
             coalesce(sum(invoice_amount), 0) AS paid_amount
      FROM vi
      WHERE payment_status = 'Paid' AND payment_date IS NOT NULL AND project_id IS NOT NULL
      GROUP BY 1, 2)
