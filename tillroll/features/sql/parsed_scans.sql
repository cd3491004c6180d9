-- Every scan with its amount and retailer id read from text; null when unreadable.
SELECT *,
       CASE WHEN coalesce(bill_total, '') = '' THEN 0
            WHEN regexp_full_match(bill_total, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(bill_total AS DOUBLE)) THEN try_cast(bill_total AS DOUBLE)
       END AS amount,
       CASE WHEN coalesce(retailer_id, '') = '' THEN 99999999
            WHEN regexp_full_match(retailer_id, ' *[+-]?[0-9]+ *') THEN try_cast(retailer_id AS BIGINT)
       END AS retailerId
FROM customer_scans
