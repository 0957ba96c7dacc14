SELECT project_id, cost_code, original_budget, approved_variations, revised_budget,
       CAST(revised_budget - (original_budget + approved_variations) AS DECIMAL(38,2)) AS difference
FROM bc
WHERE original_budget IS NOT NULL AND approved_variations IS NOT NULL AND revised_budget IS NOT NULL
  AND revised_budget <> original_budget + approved_variations
