-- uses: project_cash_totals
SELECT count(*) AS project_count,
       round(CAST(coalesce(sum(spent), 0) AS DECIMAL(30,2)) * 0.0000001, 2) AS cash_spent_cr,
       round(CAST(coalesce(sum(unpaid), 0) AS DECIMAL(30,2)) * 0.0000001, 2) AS unpaid_invoices_cr,
       round(CAST(coalesce(sum(overdue), 0) AS DECIMAL(30,2)) * 0.0000001, 2) AS overdue_unpaid_cr,
       round(CAST(coalesce(sum(po_balance), 0) AS DECIMAL(30,2)) * 0.0000001, 2) AS open_po_balance_cr,
       round(CAST(coalesce(sum(open_accruals), 0) AS DECIMAL(30,2)) * 0.0000001, 2) AS open_accruals_cr,
       round(CAST(coalesce(sum(need), 0) AS DECIMAL(30,2)) * 0.0000001, 2) AS projected_cash_need_cr,
       count(*) FILTER (WHERE need > 500000000) AS high_risk_projects
FROM project_cash_totals
