SELECT b.project_id, b.cost_code, b.cost_description,
       round(CAST(b.revised_budget AS DECIMAL(30,2)) * 0.0000001, 2) AS revised_budget_cr,
       round(CAST(c.C AS DECIMAL(30,2)) * 0.0000001, 2) AS total_contract_cr,
       CAST((CASE WHEN (c.C < 0) <> (b.revised_budget < 0) THEN -1 ELSE 1 END)
         * ((2 * abs(CAST(c.C * 100 AS HUGEINT)) * 1000 + abs(CAST(b.revised_budget * 100 AS HUGEINT)))
            // (2 * abs(CAST(b.revised_budget * 100 AS HUGEINT)))) AS DECIMAL(36,0)) * 0.1 AS utilisation_pct
FROM bc b
JOIN (SELECT project_id, cost_code, sum(revised_contract_value) AS C
      FROM vc GROUP BY project_id, cost_code) c
  ON c.project_id = b.project_id AND c.cost_code = b.cost_code
WHERE (b.revised_budget > 0 AND c.C >= 0.95 * b.revised_budget AND c.C <= b.revised_budget)
   OR (b.revised_budget < 0 AND c.C <= 0.95 * b.revised_budget AND c.C >= b.revised_budget)
