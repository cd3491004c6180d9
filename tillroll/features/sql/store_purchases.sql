-- Accepted scans at real stores.
-- uses: kept_scans
SELECT * FROM kept_scans WHERE accepted AND retailerId NOT IN (99999999, 99999998)
