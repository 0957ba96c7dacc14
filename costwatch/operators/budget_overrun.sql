-- uses: unified_cost
SELECT project_id,
       round(CAST(B AS DECIMAL(30,2)) * 0.0000001, 2) AS revised_budget_cr,
       round(CAST(F AS DECIMAL(30,2)) * 0.0000001, 2) AS forecast_cost_cr,
       round(CAST(F - B AS DECIMAL(30,2)) * 0.0000001, 2) AS excess_cr
FROM (SELECT project_id, sum(revised_budget) AS B, sum(forecast_cost) AS F
      FROM unified_cost GROUP BY project_id)
WHERE F > B
