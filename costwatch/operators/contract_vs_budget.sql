-- uses: unified_cost
SELECT cost_code, count(*) AS line_count,
       round(CAST(sum(revised_budget) AS DECIMAL(30,2)) * 0.0000001, 2) AS revised_budget_cr,
       round(CAST(sum(total_contract) AS DECIMAL(30,2)) * 0.0000001, 2) AS total_contract_cr,
       round(CAST(sum(total_contract) - sum(revised_budget) AS DECIMAL(30,2)) * 0.0000001, 2) AS gap_cr
FROM unified_cost
GROUP BY cost_code
