-- The genome-browser binning scheme, finest level first.
SELECT [(17, 585), (20, 73), (23, 9), (26, 1), (29, 0)] AS levels
