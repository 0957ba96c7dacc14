WITH billed AS (
  SELECT *, count(*) OVER (PARTITION BY vendor_id) AS n, row_number() OVER (PARTITION BY vendor_id ORDER BY invoice_amount) AS place
  FROM vi WHERE vendor_id IS NOT NULL AND invoice_amount > 0
), usual AS (
  SELECT vendor_id, invoice_amount AS usual_amount FROM billed WHERE n >= 20 AND place = (n + 1) // 2
), apart AS (
  SELECT *, abs(ln(invoice_amount::DOUBLE / usual_amount::DOUBLE)) AS distance FROM billed JOIN usual USING (vendor_id)
), ranked AS (
  SELECT vendor_id, n, distance, row_number() OVER (PARTITION BY vendor_id ORDER BY distance) AS place FROM apart
), spread AS (
  SELECT vendor_id, distance AS spread FROM ranked WHERE place = (n + 1) // 2
)
SELECT vendor_id, invoice_number, po_number, invoice_date, invoice_amount, usual_amount, invoice_amount::DOUBLE / usual_amount::DOUBLE AS times_usual
FROM apart JOIN spread USING (vendor_id) WHERE distance > 5 * spread
