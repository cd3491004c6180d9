-- uses: scan_features_by_cutoff
SELECT * FROM scan_features_by_cutoff WHERE cutoff = last_day(cutoff)
