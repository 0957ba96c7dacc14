-- uses: unified_cost
SELECT cost_category, line_count,
       round(CAST(B AS DECIMAL(30,2)) * 0.0000001, 2) AS revised_budget_cr,
       round(CAST(F AS DECIMAL(30,2)) * 0.0000001, 2) AS forecast_cost_cr,
       CASE WHEN T IS NULL OR T = 0 THEN NULL ELSE
         CAST((CASE WHEN (F < 0) <> (T < 0) THEN -1 ELSE 1 END)
           * ((2 * abs(CAST(F * 100 AS HUGEINT)) * 10000 + abs(CAST(T * 100 AS HUGEINT)))
              // (2 * abs(CAST(T * 100 AS HUGEINT)))) AS DECIMAL(36,0)) * 0.01
       END AS share_pct
FROM (SELECT cost_category, count(*) AS line_count, sum(revised_budget) AS B, sum(forecast_cost) AS F,
             sum(sum(forecast_cost)) OVER () AS T
      FROM unified_cost GROUP BY cost_category)
