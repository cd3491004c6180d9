SELECT id AS customerId, DATE '2022-09-01' - created_at::DATE AS customerLifetime,
       preferred_mall_id AS preferredMallId, user_name AS userName, first_name AS firstName,
       last_name AS lastName, last_login AS lastLogin, email, gender, dob,
       signup_source AS source, tier_id AS tierId, is_active AS isActive
FROM customer_users
