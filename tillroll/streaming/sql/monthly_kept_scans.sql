-- uses: kept_scans
SELECT *, strftime(createdAt, '%Y-%m') AS scanMonth FROM kept_scans
