SELECT v.vendor_id,
       coalesce(c.n, 0) AS contract_count,
       CAST(coalesce(c.total_contract, 0) AS DECIMAL(38,2)) AS total_contract,
       CAST(coalesce(p.total_po, 0) AS DECIMAL(38,2)) AS total_po,
       CAST(coalesce(i.total_invoiced, 0) AS DECIMAL(38,2)) AS total_invoiced,
       CAST(coalesce(i.total_paid, 0) AS DECIMAL(38,2)) AS total_paid,
       CAST(coalesce(i.total_unpaid, 0) AS DECIMAL(38,2)) AS total_unpaid,
       CAST(coalesce(i.overdue_unpaid, 0) AS DECIMAL(38,2)) AS overdue_unpaid
FROM (SELECT vendor_id FROM vc WHERE vendor_id IS NOT NULL
      UNION SELECT vendor_id FROM po WHERE vendor_id IS NOT NULL
      UNION SELECT vendor_id FROM vi WHERE vendor_id IS NOT NULL) v
LEFT JOIN (SELECT vendor_id, count(*) AS n, sum(revised_contract_value) AS total_contract
           FROM vc GROUP BY vendor_id) c ON c.vendor_id = v.vendor_id
LEFT JOIN (SELECT vendor_id, sum(po_amount) AS total_po FROM po GROUP BY vendor_id) p
  ON p.vendor_id = v.vendor_id
LEFT JOIN (SELECT vendor_id, sum(invoice_amount) AS total_invoiced,
                  sum(CASE WHEN payment_status = 'Paid' THEN invoice_amount END) AS total_paid,
                  sum(CASE WHEN payment_status = 'Unpaid' THEN invoice_amount END) AS total_unpaid,
                  sum(CASE WHEN payment_status = 'Unpaid' AND due_date < {as_of} THEN invoice_amount END)
                    AS overdue_unpaid
           FROM vi GROUP BY vendor_id) i ON i.vendor_id = v.vendor_id
