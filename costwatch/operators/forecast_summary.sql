-- uses: project_cost_totals
SELECT project_id, project_name, location, project_type, status,
       round(CAST(budget AS DECIMAL(30,2)) * 0.0000001, 2) AS revised_budget_cr,
       round(CAST(contract AS DECIMAL(30,2)) * 0.0000001, 2) AS total_contract_cr,
       round(CAST(po AS DECIMAL(30,2)) * 0.0000001, 2) AS total_po_cr,
       round(CAST(invoiced AS DECIMAL(30,2)) * 0.0000001, 2) AS total_invoiced_cr,
       round(CAST(accrued AS DECIMAL(30,2)) * 0.0000001, 2) AS total_accrued_cr,
       round(CAST(forecast AS DECIMAL(30,2)) * 0.0000001, 2) AS forecast_cost_cr,
       round(CAST(variance AS DECIMAL(30,2)) * 0.0000001, 2) AS variance_cr,
       CASE WHEN budget IS NULL OR budget = 0 THEN NULL ELSE
         CAST((CASE WHEN (variance < 0) <> (budget < 0) THEN -1 ELSE 1 END)
           * ((2 * abs(CAST(variance * 100 AS HUGEINT)) * 10000 + abs(CAST(budget * 100 AS HUGEINT)))
              // (2 * abs(CAST(budget * 100 AS HUGEINT)))) AS DECIMAL(36,0)) * 0.01
       END AS variance_pct,
       CASE WHEN budget > 0 AND variance * 100 <= 5 * budget THEN 'Low'
            WHEN budget < 0 AND variance * 100 >= 5 * budget THEN 'Low'
            WHEN budget > 0 AND variance * 100 <= 10 * budget THEN 'Medium'
            WHEN budget < 0 AND variance * 100 >= 10 * budget THEN 'Medium'
            ELSE 'High' END AS cost_risk
FROM project_cost_totals
