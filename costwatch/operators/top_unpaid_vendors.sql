SELECT vendor_id, unpaid_amount, unpaid_count, CAST(vendor_rank AS INTEGER) AS vendor_rank
FROM (SELECT vendor_id, CAST(sum(invoice_amount) AS DECIMAL(38,2)) AS unpaid_amount, count(*) AS unpaid_count,
             row_number() OVER (ORDER BY sum(invoice_amount) DESC NULLS LAST, vendor_id) AS vendor_rank
      FROM vi WHERE payment_status = 'Unpaid' AND vendor_id IS NOT NULL
      GROUP BY vendor_id)
WHERE vendor_rank <= 20
