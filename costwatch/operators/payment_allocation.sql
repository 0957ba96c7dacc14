-- uses: payment_balances
-- Two running totals per vendor, joined where their intervals overlap.
SELECT c.vendor_id, c.invoice_number AS credit_invoice_number, d.invoice_number AS debt_invoice_number, d.due_date,
       CAST(least(c.upto, d.upto) - greatest(c.upto - c.amount, d.upto - d.amount) AS DECIMAL(38,2)) AS applied_amount
FROM (SELECT vendor_id, invoice_number, -balance AS amount, sum(-balance) OVER (PARTITION BY vendor_id ORDER BY invoice_number NULLS LAST ROWS UNBOUNDED PRECEDING) AS upto
      FROM payment_balances WHERE balance < 0) c
JOIN (SELECT vendor_id, invoice_number, due_date, balance AS amount,
             sum(balance) OVER (PARTITION BY vendor_id ORDER BY due_date NULLS LAST, invoice_number NULLS LAST ROWS UNBOUNDED PRECEDING) AS upto
      FROM payment_balances WHERE balance > 0) d
  ON c.vendor_id = d.vendor_id AND c.upto - c.amount < d.upto AND d.upto - d.amount < c.upto
