-- uses: po_over_invoiced
SELECT invoice_number, po_number, vendor_id, invoice_amount, due_date, open_amount, hold_reasons,
       CAST(CASE WHEN len(hold_reasons) = 0 THEN open_amount ELSE 0 END AS DECIMAL(38,2)) AS pay_amount
FROM (SELECT *, list_filter([CASE WHEN invoice_date < po_date THEN 'before_order' END,
                             CASE WHEN same_number > 1 AND vendor_id IS NOT NULL AND invoice_number IS NOT NULL THEN 'duplicate' END,
                             CASE WHEN vendor_id IS NULL OR invoice_number IS NULL OR invoice_amount IS NULL THEN 'incomplete' END,
                             CASE WHEN known IS NULL THEN 'no_order' END,
                             CASE WHEN vendor_id <> po_vendor THEN 'other_vendor' END,
                             CASE WHEN po_number IN (SELECT po_number FROM po_over_invoiced) THEN 'over_invoiced' END,
                             CASE WHEN invoice_amount >= 0 AND open_amount <= 0 THEN 'settled' END], lambda r: r IS NOT NULL) AS hold_reasons
      FROM (SELECT i.*, o.po_date, o.vendor_id AS po_vendor, o.po_number AS known, CAST(i.invoice_amount - coalesce(p.paid, 0) AS DECIMAL(38,2)) AS open_amount
            FROM (SELECT *, count(*) OVER (PARTITION BY vendor_id, invoice_number) AS same_number FROM (SELECT DISTINCT * FROM vi)) i
            LEFT JOIN po o ON o.po_number = i.po_number
            LEFT JOIN (SELECT vendor_id, trim(invoice_number) AS invoice_number, sum(paid_amount) AS paid FROM part_payments WHERE payment_date <= {as_of} GROUP BY ALL) p
              ON p.vendor_id = i.vendor_id AND p.invoice_number = i.invoice_number
            WHERE i.payment_status = 'Unpaid' AND i.due_date <= {as_of}))
