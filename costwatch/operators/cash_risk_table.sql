-- uses: cashflow_projection
SELECT project_id, project_name, location, unpaid_invoices_cr, overdue_unpaid_cr, projected_cash_need_cr, cash_risk
FROM cashflow_projection
