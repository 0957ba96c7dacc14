SELECT contract_id, project_id, cost_code, vendor_id, revised_contract_value, contract_start_date, contract_end_date
FROM vc c
WHERE contract_status = 'Active'
  AND NOT EXISTS (SELECT 1 FROM po WHERE po.contract_id = c.contract_id)
