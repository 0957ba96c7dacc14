-- uses: unified_cost
SELECT project_id, cost_code, cost_description, cost_category,
       round(CAST(revised_budget AS DECIMAL(30,2)) * 0.0000001, 2) AS revised_budget_cr,
       round(CAST(total_contract AS DECIMAL(30,2)) * 0.0000001, 2) AS total_contract_cr,
       round(CAST(total_invoiced AS DECIMAL(30,2)) * 0.0000001, 2) AS total_invoiced_cr,
       round(CAST(forecast_cost AS DECIMAL(30,2)) * 0.0000001, 2) AS forecast_cost_cr,
       round(CAST(total_paid AS DECIMAL(30,2)) * 0.0000001, 2) AS total_paid_cr,
       round(CAST(total_unpaid AS DECIMAL(30,2)) * 0.0000001, 2) AS total_unpaid_cr
FROM unified_cost
