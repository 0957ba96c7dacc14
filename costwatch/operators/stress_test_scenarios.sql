-- uses: forecast_summary
SELECT f.project_id, x.factor, f.forecast_cost_cr, f.revised_budget_cr,
       round(f.forecast_cost_cr * x.factor, 2) AS stressed_forecast_cr,
       round(f.forecast_cost_cr * x.factor - f.revised_budget_cr, 2) AS stressed_variance_cr
FROM forecast_summary f
CROSS JOIN (VALUES (CAST(1.05 AS DECIMAL(3,2))), (CAST(1.10 AS DECIMAL(3,2))),
                   (CAST(1.20 AS DECIMAL(3,2))), (CAST(1.30 AS DECIMAL(3,2)))) AS x(factor)
