-- Kept scans that identify their bill, with the cleaned bill number.
-- uses: kept_scans
SELECT k.*,
       translate(trim(s.bill_number, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS billNumber
FROM kept_scans k JOIN customer_scans s USING (id)
WHERE k.retailerId NOT IN (99999999, 99999998) AND trim(s.bill_number, ' ') <> ''
