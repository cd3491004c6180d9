-- uses: kept_scans
WITH loads AS (
    SELECT customerId, count(*) OVER last_hour AS peakScans, createdAt AS peakAt,
           count(DISTINCT mallId) OVER last_hour AS peakMalls
    FROM kept_scans
    WINDOW last_hour AS (
        PARTITION BY customerId ORDER BY epoch_us(createdAt) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
    )
)
SELECT * FROM loads QUALIFY row_number() OVER (PARTITION BY customerId ORDER BY peakScans DESC, peakAt) = 1
