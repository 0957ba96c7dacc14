SELECT vendor_id, invoice_number, count(*) AS row_count,
       count(DISTINCT (invoice_number, po_number, project_id, cost_code, vendor_id, invoice_amount,
                       invoice_date, payment_status, payment_date, due_date)) AS distinct_rows,
       CAST(sum(invoice_amount) AS DECIMAL(38,2)) AS total_amount,
       min(invoice_date) AS min_invoice_date, max(invoice_date) AS max_invoice_date
FROM vi
WHERE vendor_id IS NOT NULL AND invoice_number IS NOT NULL
GROUP BY vendor_id, invoice_number
HAVING count(*) >= 2
