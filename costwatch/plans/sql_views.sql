SELECT * FROM (VALUES
  ('stg_project_master', 'table'), ('stg_budget_cost_codes', 'table'), ('stg_vendor_contracts', 'table'),
  ('stg_purchase_orders', 'table'), ('stg_vendor_invoices', 'table'), ('stg_accruals', 'table'),
  ('vw_contract_totals', 'view'), ('vw_po_totals', 'view'), ('vw_invoice_totals', 'view'),
  ('vw_accrual_totals', 'view'), ('vw_unified_cost', 'view'), ('vw_forecast_summary', 'view'),
  ('vw_cashflow_projection', 'view'), ('vw_invoice_aging', 'view'), ('vw_portfolio_risk', 'view')
) AS v(name, kind)
