SELECT i.po_number, i.invoice_number, i.invoice_date, i.invoice_amount, p.po_amount,
       CAST(sum(i.invoice_amount) OVER (PARTITION BY i.po_number ORDER BY i.invoice_date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_invoiced,
       sum(i.invoice_amount) OVER (PARTITION BY i.po_number ORDER BY i.invoice_date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) > p.po_amount AS exceeds_po
FROM vi i JOIN po p ON p.po_number = i.po_number
WHERE i.invoice_date IS NOT NULL
