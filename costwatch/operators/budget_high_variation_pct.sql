SELECT project_id, cost_code, cost_description,
       round(CAST(original_budget AS DECIMAL(30,2)) * 0.0000001, 2) AS original_budget_cr,
       round(CAST(approved_variations AS DECIMAL(30,2)) * 0.0000001, 2) AS approved_variations_cr,
       round(CAST(revised_budget AS DECIMAL(30,2)) * 0.0000001, 2) AS revised_budget_cr,
       CAST(((2 * abs(CAST(approved_variations * 100 AS HUGEINT)) * 1000 + abs(CAST(original_budget * 100 AS HUGEINT)))
            // (2 * abs(CAST(original_budget * 100 AS HUGEINT)))) AS DECIMAL(36,0)) * 0.1 AS variation_pct,
       revision_reason
FROM bc
WHERE original_budget > 0 AND abs(approved_variations) > 0.20 * original_budget
