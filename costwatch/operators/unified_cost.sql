-- uses: contract_totals, po_totals, invoice_totals, accrual_totals
SELECT b.project_id, b.cost_code, b.cost_description, b.cost_category,
       b.original_budget, b.approved_variations, b.revised_budget,
       CAST(coalesce(c.total_revised_contract, 0) AS DECIMAL(38,2)) AS total_contract,
       CAST(coalesce(c.total_revised_contract, 0) - b.revised_budget AS DECIMAL(38,2)) AS contract_vs_budget,
       CASE WHEN b.revised_budget IS NULL OR b.revised_budget = 0 THEN NULL ELSE
         CAST((CASE WHEN (coalesce(c.total_revised_contract, 0) < 0) <> (b.revised_budget < 0) THEN -1 ELSE 1 END)
           * ((2 * abs(CAST(coalesce(c.total_revised_contract, 0) * 100 AS HUGEINT)) * 10000
               + abs(CAST(b.revised_budget * 100 AS HUGEINT)))
              // (2 * abs(CAST(b.revised_budget * 100 AS HUGEINT)))) AS DECIMAL(36,0)) * 0.01
       END AS contract_utilisation_pct,
       CAST(coalesce(p.total_po, 0) AS DECIMAL(38,2)) AS total_po,
       CAST(coalesce(p.remaining_po_balance, 0) AS DECIMAL(38,2)) AS remaining_po_balance,
       CAST(coalesce(i.total_invoiced, 0) AS DECIMAL(38,2)) AS total_invoiced,
       CAST(coalesce(i.total_paid, 0) AS DECIMAL(38,2)) AS total_paid,
       CAST(coalesce(i.total_unpaid, 0) AS DECIMAL(38,2)) AS total_unpaid,
       CAST(coalesce(a.total_accrued, 0) AS DECIMAL(38,2)) AS total_accrued,
       CAST(coalesce(i.total_invoiced, 0) + coalesce(a.total_accrued, 0)
            + coalesce(p.remaining_po_balance, 0) AS DECIMAL(38,2)) AS forecast_cost
FROM bc b
LEFT JOIN contract_totals c ON c.project_id = b.project_id AND c.cost_code = b.cost_code
LEFT JOIN po_totals p ON p.project_id = b.project_id AND p.cost_code = b.cost_code
LEFT JOIN invoice_totals i ON i.project_id = b.project_id AND i.cost_code = b.cost_code
LEFT JOIN accrual_totals a ON a.project_id = b.project_id AND a.cost_code = b.cost_code
