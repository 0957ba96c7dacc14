-- uses: project_cost_totals
SELECT count(*) AS project_count,
       round(CAST(sum(budget) AS DECIMAL(30,2)) * 0.0000001, 2) AS total_budget_cr,
       round(CAST(sum(forecast) AS DECIMAL(30,2)) * 0.0000001, 2) AS total_forecast_cr,
       round(CAST(sum(forecast) - sum(budget) AS DECIMAL(30,2)) * 0.0000001, 2) AS variance_cr,
       CASE WHEN sum(budget) IS NULL OR sum(budget) = 0 THEN NULL ELSE
         CAST((CASE WHEN (sum(forecast) - sum(budget) < 0) <> (sum(budget) < 0) THEN -1 ELSE 1 END)
           * ((2 * abs(CAST((sum(forecast) - sum(budget)) * 100 AS HUGEINT)) * 10000
               + abs(CAST(sum(budget) * 100 AS HUGEINT)))
              // (2 * abs(CAST(sum(budget) * 100 AS HUGEINT)))) AS DECIMAL(36,0)) * 0.01
       END AS variance_pct
FROM project_cost_totals
