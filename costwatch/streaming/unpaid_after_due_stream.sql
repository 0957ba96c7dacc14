SELECT i.vendor_id, i.invoice_number, i.due_date, CAST(i.billed AS DECIMAL(38,2)) AS billed, CAST(coalesce(p.paid, 0) AS DECIMAL(38,2)) AS paid_by_due
FROM (SELECT vendor_id, invoice_number, coalesce(sum(invoice_amount), 0) AS billed, min(due_date) AS due_date
      FROM vi WHERE vendor_id IS NOT NULL AND invoice_number IS NOT NULL GROUP BY ALL) i
LEFT JOIN (SELECT d.vendor_id, d.invoice_number, sum(x.amount) AS paid
           FROM (SELECT vendor_id, invoice_number, min(due_date) AS due_date FROM vi GROUP BY ALL) d
           JOIN (SELECT vendor_id, invoice_number, payment_date, invoice_amount AS amount FROM vi WHERE payment_status = 'Paid'
                 UNION ALL SELECT vendor_id, trim(invoice_number), payment_date, paid_amount FROM part_payments) x
             ON x.vendor_id = d.vendor_id AND x.invoice_number = d.invoice_number AND x.payment_date <= d.due_date
           GROUP BY ALL) p USING (vendor_id, invoice_number)
WHERE i.due_date < {as_of} AND coalesce(p.paid, 0) < i.billed
