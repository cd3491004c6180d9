-- uses: game_features, contest_features, engagement_features, gem_features, referral_features
SELECT * FROM game_features
FULL JOIN contest_features USING (customerId)
FULL JOIN engagement_features USING (customerId)
FULL JOIN gem_features USING (customerId)
FULL JOIN referral_features USING (customerId)
