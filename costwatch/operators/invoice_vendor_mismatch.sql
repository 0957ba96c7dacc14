SELECT i.invoice_number, i.po_number, i.vendor_id AS invoice_vendor_id, p.vendor_id AS po_vendor_id,
       i.invoice_amount, i.invoice_date
FROM vi i JOIN po p ON p.po_number = i.po_number
WHERE i.vendor_id IS DISTINCT FROM p.vendor_id
