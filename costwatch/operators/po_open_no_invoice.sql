SELECT p.po_number, p.contract_id, p.project_id, p.cost_code, p.po_status, p.po_date,
       p.expected_delivery_date,
       round(CAST(p.po_amount AS DECIMAL(30,2)) * 0.0000001, 2) AS po_amount_cr
FROM po p
WHERE p.po_status = 'Open'
  AND NOT EXISTS (SELECT 1 FROM vi WHERE vi.po_number = p.po_number)
