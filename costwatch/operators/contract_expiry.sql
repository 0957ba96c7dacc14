SELECT c.contract_id, c.project_id, c.cost_code, c.vendor_id, c.contract_end_date,
       CAST(c.contract_end_date - {as_of} AS INTEGER) AS days_to_end,
       c.revised_contract_value,
       CAST(coalesce(p.po, 0) AS DECIMAL(38,2)) AS total_po,
       CAST(c.revised_contract_value - coalesce(p.po, 0) AS DECIMAL(38,2)) AS uncommitted
FROM vc c
LEFT JOIN (SELECT contract_id, sum(po_amount) AS po FROM po WHERE contract_id IS NOT NULL GROUP BY contract_id) p
  ON p.contract_id = c.contract_id
WHERE c.contract_status = 'Active' AND c.contract_end_date <= {as_of} + INTERVAL 90 DAY
