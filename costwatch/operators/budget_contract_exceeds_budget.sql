SELECT b.project_id, b.cost_code, b.cost_description,
       round(CAST(b.revised_budget AS DECIMAL(30,2)) * 0.0000001, 2) AS revised_budget_cr,
       round(CAST(c.C AS DECIMAL(30,2)) * 0.0000001, 2) AS total_contract_cr,
       round(CAST(c.C - b.revised_budget AS DECIMAL(30,2)) * 0.0000001, 2) AS over_by_cr
FROM bc b
JOIN (SELECT project_id, cost_code, sum(revised_contract_value) AS C
      FROM vc GROUP BY project_id, cost_code) c
  ON c.project_id = b.project_id AND c.cost_code = b.cost_code
WHERE c.C > b.revised_budget
