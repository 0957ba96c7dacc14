SELECT contract_id, project_id, cost_code, vendor_name,
       round(CAST(original_contract_value AS DECIMAL(30,2)) * 0.0000001, 2) AS original_contract_cr,
       round(CAST(approved_amendments AS DECIMAL(30,2)) * 0.0000001, 2) AS approved_amendments_cr,
       CAST(((2 * abs(CAST(approved_amendments * 100 AS HUGEINT)) * 1000
              + abs(CAST(original_contract_value * 100 AS HUGEINT)))
            // (2 * abs(CAST(original_contract_value * 100 AS HUGEINT)))) AS DECIMAL(36,0)) * 0.1 AS amendment_pct
FROM vc
WHERE original_contract_value > 0 AND abs(approved_amendments) > 0.20 * original_contract_value
