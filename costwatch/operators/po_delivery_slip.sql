SELECT p.po_number, p.contract_id, p.project_id, p.cost_code, p.vendor_id, p.po_status, p.expected_delivery_date,
       CAST({as_of} - p.expected_delivery_date AS INTEGER) AS days_late, p.po_amount,
       CAST(coalesce(i.invoiced, 0) AS DECIMAL(38,2)) AS invoiced,
       CAST(p.po_amount - coalesce(i.invoiced, 0) AS DECIMAL(38,2)) AS uninvoiced
FROM po p
LEFT JOIN (SELECT po_number, sum(invoice_amount) AS invoiced FROM vi WHERE po_number IS NOT NULL GROUP BY po_number) i
  ON i.po_number = p.po_number
WHERE p.po_status IN ('Open', 'Partial') AND p.expected_delivery_date < {as_of}
