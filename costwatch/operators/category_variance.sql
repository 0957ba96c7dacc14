-- uses: unified_cost
SELECT project_id, cost_category, CAST(B AS DECIMAL(38,2)) AS revised_budget, F AS forecast_cost,
       CAST(F - B AS DECIMAL(38,2)) AS variance,
       CASE WHEN B IS NULL OR B = 0 THEN NULL ELSE
         CAST((CASE WHEN (F - B < 0) <> (B < 0) THEN -1 ELSE 1 END)
           * ((2 * abs(CAST((F - B) * 100 AS HUGEINT)) * 10000 + abs(CAST(B * 100 AS HUGEINT)))
              // (2 * abs(CAST(B * 100 AS HUGEINT)))) AS DECIMAL(36,0)) * 0.01
       END AS variance_pct
FROM (SELECT project_id, cost_category, sum(revised_budget) AS B, sum(forecast_cost) AS F
      FROM unified_cost GROUP BY project_id, cost_category)
