-- uses: project_cash_totals
SELECT project_id, project_name, location, status,
       round(CAST(spent AS DECIMAL(30,2)) * 0.0000001, 2) AS cash_spent_cr,
       round(CAST(unpaid AS DECIMAL(30,2)) * 0.0000001, 2) AS unpaid_invoices_cr,
       round(CAST(overdue AS DECIMAL(30,2)) * 0.0000001, 2) AS overdue_unpaid_cr,
       round(CAST(po_balance AS DECIMAL(30,2)) * 0.0000001, 2) AS open_po_balance_cr,
       round(CAST(open_accruals AS DECIMAL(30,2)) * 0.0000001, 2) AS open_accruals_cr,
       round(CAST(need AS DECIMAL(30,2)) * 0.0000001, 2) AS projected_cash_need_cr,
       CASE WHEN need > 500000000 THEN 'High' WHEN need > 200000000 THEN 'Medium'
            ELSE 'Low' END AS cash_risk
FROM project_cash_totals
