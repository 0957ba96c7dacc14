-- uses: forecast_summary
SELECT project_id, project_name, revised_budget_cr, forecast_cost_cr, variance_cr, variance_pct, cost_risk
FROM forecast_summary
