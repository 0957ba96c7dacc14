SELECT i.invoice_number, i.project_id, i.cost_code, i.vendor_id,
       round(CAST(i.invoice_amount AS DECIMAL(30,2)) * 0.0000001, 4) AS invoice_amount_cr,
       i.invoice_date, p.po_date,
       CAST(p.po_date - i.invoice_date AS INTEGER) AS days_before_po
FROM vi i JOIN po p ON p.po_number = i.po_number
WHERE i.invoice_date < p.po_date
