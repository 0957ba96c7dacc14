-- What is owed per vendor and invoice number after part payments.
SELECT vendor_id, invoice_number, coalesce(sum(unpaid), 0) - coalesce(sum(paid), 0) AS balance, min(due_date) AS due_date
FROM (SELECT vendor_id, invoice_number, invoice_amount AS unpaid, NULL::DECIMAL(18,2) AS paid, due_date FROM vi WHERE payment_status = 'Unpaid'
      UNION ALL
      SELECT vendor_id::INT, nullif(regexp_replace(invoice_number, '^\s+|\s+$', '', 'g'), ''), NULL, paid_amount, NULL
      FROM part_payments WHERE payment_date <= {as_of})
GROUP BY ALL HAVING vendor_id IS NOT NULL
