-- uses: unified_cost
SELECT a.cost_code AS cost_code_a, b.cost_code AS cost_code_b, count(*) AS projects, count_if(a.over_budget) AS overruns_a, count_if(b.over_budget) AS overruns_b,
       count_if(a.over_budget AND b.over_budget) AS overruns_both,
       count_if(a.over_budget AND b.over_budget)::DOUBLE * count(*) / (count_if(a.over_budget)::DOUBLE * count_if(b.over_budget)) AS lift
FROM (SELECT project_id, cost_code, bool_or(coalesce(forecast_cost > revised_budget, false)) AS over_budget FROM unified_cost GROUP BY ALL) a
JOIN (SELECT project_id, cost_code, bool_or(coalesce(forecast_cost > revised_budget, false)) AS over_budget FROM unified_cost GROUP BY ALL) b
  ON a.project_id = b.project_id AND a.cost_code < b.cost_code
GROUP BY ALL HAVING count_if(a.over_budget AND b.over_budget) > 0
