-- uses: unified_cost
SELECT project_id, cost_code, cost_description,
       round(CAST(revised_budget AS DECIMAL(30,2)) * 0.0000001, 2) AS revised_budget_cr,
       round(CAST(total_contract AS DECIMAL(30,2)) * 0.0000001, 2) AS total_contract_cr,
       CASE WHEN revised_budget = 0 THEN NULL ELSE
         CAST((CASE WHEN (total_contract - revised_budget < 0) <> (revised_budget < 0) THEN -1 ELSE 1 END)
           * ((2 * abs(CAST((total_contract - revised_budget) * 100 AS HUGEINT)) * 1000
               + abs(CAST(revised_budget * 100 AS HUGEINT)))
              // (2 * abs(CAST(revised_budget * 100 AS HUGEINT)))) AS DECIMAL(36,0)) * 0.1
       END AS over_pct,
       round(CAST(total_contract - revised_budget AS DECIMAL(30,2)) * 0.0000001, 2) AS excess_cr
FROM unified_cost
WHERE total_contract > 1.20 * revised_budget
