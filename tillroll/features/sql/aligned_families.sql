-- All feature families side by side, for every customer who is in any of them.
-- uses: scan_features, device_features, coupon_features, reward_features, game_features
-- uses: contest_features, engagement_features, gem_features, referral_features
SELECT * FROM scan_features
FULL JOIN device_features USING (customerId)
FULL JOIN coupon_features USING (customerId)
FULL JOIN reward_features USING (customerId)
FULL JOIN game_features USING (customerId)
FULL JOIN contest_features USING (customerId)
FULL JOIN engagement_features USING (customerId)
FULL JOIN gem_features USING (customerId)
FULL JOIN referral_features USING (customerId)
