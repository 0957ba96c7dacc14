-- uses: unified_cost
SELECT project_id, cost_code, revised_budget, forecast_cost, overrun, CAST(line_rank AS INTEGER) AS line_rank
FROM (SELECT project_id, cost_code, revised_budget, forecast_cost,
             forecast_cost - revised_budget AS overrun,
             row_number() OVER (PARTITION BY project_id
                                ORDER BY forecast_cost - revised_budget DESC, cost_code COLLATE "C") AS line_rank
      FROM unified_cost
      WHERE revised_budget IS NOT NULL AND forecast_cost - revised_budget > 0)
WHERE line_rank <= 5
