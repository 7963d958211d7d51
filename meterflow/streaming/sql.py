"""DuckDB reference SQL used by the tests to verify streaming-only results."""

OVERDUE_READINGS = """
SELECT reading_id, meterno, bill_id AS invoiceno, reading_date,
       reading_date + INTERVAL 7 DAY AS due_at
FROM meter_reading r
WHERE billed = 'Y' AND reading_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM invoice_master i JOIN billing_summary b ON b.bill_id = i.bill_key
    WHERE i.invoiceno = r.bill_id
      AND posted_at BETWEEN r.reading_date AND r.reading_date + INTERVAL 7 DAY)"""
