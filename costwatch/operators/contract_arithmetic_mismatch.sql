SELECT contract_id, project_id, cost_code, original_contract_value, approved_amendments, revised_contract_value,
       CAST(revised_contract_value - (original_contract_value + approved_amendments) AS DECIMAL(38,2)) AS difference
FROM vc
WHERE original_contract_value IS NOT NULL AND approved_amendments IS NOT NULL AND revised_contract_value IS NOT NULL
  AND revised_contract_value <> original_contract_value + approved_amendments
