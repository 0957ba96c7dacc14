SELECT project_id, cost_code,
       count(contract_id) AS contract_count,
       sum(original_contract_value) AS total_original_contract,
       sum(approved_amendments) AS total_amendments,
       sum(revised_contract_value) AS total_revised_contract
FROM vc
GROUP BY project_id, cost_code
