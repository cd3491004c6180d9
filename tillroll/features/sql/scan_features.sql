-- uses: scan_features_by_cutoff
SELECT * EXCLUDE (cutoff) FROM scan_features_by_cutoff WHERE cutoff = DATE '2022-08-17'
