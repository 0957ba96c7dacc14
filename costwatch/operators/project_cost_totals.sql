-- uses: unified_cost
SELECT m.project_id, m.project_name, m.location, m.project_type, m.status,
       u.budget, u.contract, u.po, u.invoiced, u.accrued, u.forecast,
       u.forecast - u.budget AS variance
FROM pm m
JOIN (SELECT project_id,
             sum(revised_budget) AS budget, sum(total_contract) AS contract,
             sum(total_po) AS po, sum(total_invoiced) AS invoiced,
             sum(total_accrued) AS accrued, sum(forecast_cost) AS forecast
      FROM unified_cost GROUP BY project_id) u
  ON u.project_id = m.project_id
