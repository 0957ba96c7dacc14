-- uses: invoice_overdue_unpaid
SELECT * FROM invoice_overdue_unpaid
