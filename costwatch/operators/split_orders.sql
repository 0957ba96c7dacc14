-- Every week that starts with an order, without those whose orders all lie in another one.
WITH small AS (
  SELECT * FROM po WHERE po_amount > 0 AND po_amount < 10000000 AND vendor_id IS NOT NULL AND project_id IS NOT NULL AND cost_code IS NOT NULL AND po_date IS NOT NULL
), weeks AS (
  SELECT s.vendor_id, s.project_id, s.cost_code, s.po_date AS first_date, max(o.po_date) AS last_date, count(*) AS order_count, sum(o.po_amount) AS total_amount, list_sort(list(o.po_number)) AS po_numbers
  FROM (SELECT DISTINCT vendor_id, project_id, cost_code, po_date FROM small) s
  JOIN small o ON o.vendor_id = s.vendor_id AND o.project_id = s.project_id AND o.cost_code = s.cost_code AND o.po_date BETWEEN s.po_date AND s.po_date + 6
  GROUP BY ALL HAVING count(*) > 1 AND sum(o.po_amount) > 10000000
)
SELECT vendor_id, project_id, cost_code, first_date, last_date, order_count, total_amount::DECIMAL(38,2) AS total_amount, po_numbers
FROM weeks w
WHERE NOT EXISTS (SELECT 1 FROM weeks x WHERE x.vendor_id = w.vendor_id AND x.project_id = w.project_id AND x.cost_code = w.cost_code
                  AND x.first_date < w.first_date AND x.last_date >= w.last_date)
