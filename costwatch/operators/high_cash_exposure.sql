-- uses: cashflow_projection
SELECT project_id, project_name, location, status, projected_cash_need_cr,
       unpaid_invoices_cr, open_po_balance_cr, open_accruals_cr
FROM cashflow_projection
WHERE cash_risk = 'High'
