SELECT i.invoice_number, i.po_number, i.project_id AS invoice_project_id, i.cost_code AS invoice_cost_code,
       p.project_id AS po_project_id, p.cost_code AS po_cost_code, i.invoice_amount
FROM vi i JOIN po p ON p.po_number = i.po_number
WHERE i.project_id IS DISTINCT FROM p.project_id OR i.cost_code IS DISTINCT FROM p.cost_code
