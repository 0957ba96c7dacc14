SELECT c.contract_id, c.project_id, c.cost_code, c.vendor_id,
       round(CAST(c.revised_contract_value AS DECIMAL(30,2)) * 0.0000001, 2) AS revised_contract_cr,
       round(CAST(p.P AS DECIMAL(30,2)) * 0.0000001, 2) AS total_po_cr,
       round(CAST(p.P - c.revised_contract_value AS DECIMAL(30,2)) * 0.0000001, 2) AS excess_cr
FROM vc c
JOIN (SELECT contract_id, sum(po_amount) AS P FROM po GROUP BY contract_id) p
  ON p.contract_id = c.contract_id
WHERE p.P > c.revised_contract_value
