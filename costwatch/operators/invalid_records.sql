SELECT dataset, record_id, column_name, issue, count(*) AS issue_count
FROM (
  SELECT 'project_master' AS dataset, project_id AS record_id, 'project_id' AS column_name, 'missing_key' AS issue FROM pm WHERE project_id IS NULL
  UNION ALL SELECT 'budget_cost_codes', project_id || '|' || cost_code, 'project_id', 'missing_key' FROM bc WHERE project_id IS NULL
  UNION ALL SELECT 'budget_cost_codes', project_id || '|' || cost_code, 'cost_code', 'missing_key' FROM bc WHERE cost_code IS NULL
  UNION ALL SELECT 'vendor_contracts', contract_id, 'contract_id', 'missing_key' FROM vc WHERE contract_id IS NULL
  UNION ALL SELECT 'purchase_orders', po_number, 'po_number', 'missing_key' FROM po WHERE po_number IS NULL
  UNION ALL SELECT 'accruals', accrual_id, 'accrual_id', 'missing_key' FROM ac WHERE accrual_id IS NULL
  UNION ALL SELECT 'budget_cost_codes', b.project_id || '|' || b.cost_code, 'project_id', 'orphan_reference'
    FROM bc b WHERE b.project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pm WHERE pm.project_id = b.project_id)
  UNION ALL SELECT 'vendor_contracts', x.contract_id, 'project_id,cost_code', 'orphan_reference'
    FROM vc x WHERE x.project_id IS NOT NULL AND x.cost_code IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM bc WHERE bc.project_id = x.project_id AND bc.cost_code = x.cost_code)
  UNION ALL SELECT 'purchase_orders', x.po_number, 'project_id,cost_code', 'orphan_reference'
    FROM po x WHERE x.project_id IS NOT NULL AND x.cost_code IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM bc WHERE bc.project_id = x.project_id AND bc.cost_code = x.cost_code)
  UNION ALL SELECT 'vendor_invoices', x.invoice_number, 'project_id,cost_code', 'orphan_reference'
    FROM vi x WHERE x.project_id IS NOT NULL AND x.cost_code IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM bc WHERE bc.project_id = x.project_id AND bc.cost_code = x.cost_code)
  UNION ALL SELECT 'accruals', x.accrual_id, 'project_id,cost_code', 'orphan_reference'
    FROM ac x WHERE x.project_id IS NOT NULL AND x.cost_code IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM bc WHERE bc.project_id = x.project_id AND bc.cost_code = x.cost_code)
  UNION ALL SELECT 'purchase_orders', x.po_number, 'contract_id', 'orphan_reference'
    FROM po x WHERE x.contract_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vc WHERE vc.contract_id = x.contract_id)
  UNION ALL SELECT 'vendor_invoices', x.invoice_number, 'po_number', 'orphan_reference'
    FROM vi x WHERE x.po_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM po WHERE po.po_number = x.po_number)
)
GROUP BY dataset, record_id, column_name, issue
