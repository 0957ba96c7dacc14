SELECT p.po_number, p.project_id, p.cost_code,
       round(CAST(p.po_amount AS DECIMAL(30,2)) * 0.0000001, 2) AS po_amount_cr,
       round(CAST(i.I AS DECIMAL(30,2)) * 0.0000001, 2) AS total_invoiced_cr,
       round(CAST(i.I - p.po_amount AS DECIMAL(30,2)) * 0.0000001, 2) AS over_invoiced_by_cr
FROM po p
JOIN (SELECT po_number, sum(invoice_amount) AS I FROM vi GROUP BY po_number) i
  ON i.po_number = p.po_number
WHERE i.I > p.po_amount
