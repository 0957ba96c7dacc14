-- uses: unified_cost
SELECT 'line' AS level, project_id, cost_category, cost_code,
       CAST(revised_budget AS DECIMAL(38,2)) AS revised_budget, total_contract, forecast_cost
FROM unified_cost
UNION ALL
SELECT 'category', project_id, cost_category, NULL,
       CAST(sum(revised_budget) AS DECIMAL(38,2)), sum(total_contract), sum(forecast_cost)
FROM unified_cost GROUP BY project_id, cost_category
UNION ALL
SELECT 'project', project_id, NULL, NULL,
       CAST(sum(revised_budget) AS DECIMAL(38,2)), sum(total_contract), sum(forecast_cost)
FROM unified_cost GROUP BY project_id
UNION ALL
SELECT 'portfolio', NULL, NULL, NULL,
       CAST(sum(revised_budget) AS DECIMAL(38,2)), sum(total_contract), sum(forecast_cost)
FROM unified_cost
