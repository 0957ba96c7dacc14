SELECT project_id, vendor_id AS top_vendor_id, CAST(amount AS DECIMAL(38,2)) AS top_vendor_amount,
       CAST(project_total AS DECIMAL(38,2)) AS project_total,
       CASE WHEN project_total IS NULL OR project_total = 0 OR amount IS NULL THEN NULL ELSE
         CAST((CASE WHEN (amount < 0) <> (project_total < 0) THEN -1 ELSE 1 END)
           * ((2 * abs(CAST(amount * 100 AS HUGEINT)) * 10000 + abs(CAST(project_total * 100 AS HUGEINT)))
              // (2 * abs(CAST(project_total * 100 AS HUGEINT)))) AS DECIMAL(36,0)) * 0.01
       END AS top_vendor_share_pct,
       vendor_count
FROM (SELECT project_id, vendor_id, amount,
             sum(amount) OVER (PARTITION BY project_id) AS project_total,
             count(vendor_id) OVER (PARTITION BY project_id) AS vendor_count,
             row_number() OVER (PARTITION BY project_id ORDER BY vendor_id IS NULL, amount DESC NULLS LAST, vendor_id) AS r
      FROM (SELECT project_id, vendor_id, sum(invoice_amount) AS amount FROM vi
            WHERE project_id IS NOT NULL GROUP BY 1, 2))
WHERE r = 1 AND vendor_id IS NOT NULL
