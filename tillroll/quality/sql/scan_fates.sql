-- Every scan with the first reason why it is dropped, or with whether it is accepted.
-- uses: parsed_scans, retailer_dimension
SELECT s.*,
       CASE WHEN created_at IS NULL THEN 'no_time'
            WHEN created_at::DATE > DATE '2022-08-17' THEN 'after_cutoff'
            WHEN coalesce(response, 6) = 6 THEN 'excluded_response'
            WHEN r.retailerId IS NULL THEN 'unknown_retailer'
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN response IN (1, 3, 5) THEN 'accepted'
            ELSE 'not_accepted' END AS fate
FROM parsed_scans s LEFT JOIN retailer_dimension r ON r.retailerId = s.retailerId
