-- Each order against sums over all orders and amendments up to its day.
SELECT po_number, contract_id, po_date, po_amount, value_at_order::DECIMAL(38,2) AS value_at_order, ordered_to_date::DECIMAL(38,2) AS ordered_to_date,
       (ordered_to_date - value_at_order)::DECIMAL(38,2) AS excess
FROM (
  SELECT o.po_number, o.contract_id, o.po_date, o.po_amount,
         c.original_contract_value + coalesce((SELECT sum(a.amendment_amount) FROM contract_amendments a
           WHERE nullif(regexp_replace(a.contract_id, '^\s+|\s+$', '', 'g'), '') = o.contract_id AND a.approval_date <= o.po_date), 0) AS value_at_order,
         coalesce((SELECT sum(p.po_amount) FROM po p WHERE p.contract_id = o.contract_id AND p.po_date <= o.po_date), 0) AS ordered_to_date
  FROM po o JOIN vc c ON o.contract_id = c.contract_id WHERE o.po_date IS NOT NULL
)
WHERE ordered_to_date > value_at_order
