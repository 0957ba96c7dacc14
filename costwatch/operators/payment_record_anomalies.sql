SELECT invoice_number, vendor_id, payment_status, invoice_date, payment_date, invoice_amount, issue
FROM (
  SELECT *, 'paid_without_date' AS issue FROM vi WHERE payment_status = 'Paid' AND payment_date IS NULL
  UNION ALL
  SELECT *, 'date_without_paid' FROM vi WHERE payment_date IS NOT NULL AND payment_status IS DISTINCT FROM 'Paid'
  UNION ALL
  SELECT *, 'paid_before_invoice' FROM vi WHERE payment_date < invoice_date
  UNION ALL
  SELECT *, 'status_variant' FROM vi
  WHERE payment_status NOT IN ('Paid', 'Unpaid')
    AND lower(regexp_replace(payment_status, '^\s+|\s+$', '', 'g')) IN ('paid', 'unpaid')
)
