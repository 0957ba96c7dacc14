SELECT vendor_id, count(*) AS paid_count,
       avg(CAST(payment_date - invoice_date AS DOUBLE)) AS avg_days_to_pay,
       count(*) FILTER (WHERE due_date IS NOT NULL AND payment_date > due_date) AS late_count,
       CAST(count(*) FILTER (WHERE due_date IS NOT NULL AND payment_date > due_date) AS DOUBLE) / count(*) AS late_share
FROM vi
WHERE payment_status = 'Paid' AND vendor_id IS NOT NULL AND invoice_date IS NOT NULL AND payment_date IS NOT NULL
GROUP BY vendor_id
