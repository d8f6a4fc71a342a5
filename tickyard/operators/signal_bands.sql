-- Screening labels per staged tick; null when a value read is null or NaN.
SELECT seq, symbol, "timestamp",
  CASE WHEN rsi IS NULL OR isnan(rsi) THEN NULL WHEN rsi > 70 THEN 'overbought' WHEN rsi < 30 THEN 'oversold' ELSE 'neutral' END AS rsi_band,
  CASE WHEN beta IS NULL OR isnan(beta) THEN NULL WHEN beta > 1 THEN 'volatile' WHEN beta < 1 THEN 'stable' ELSE 'neutral' END AS beta_band,
  CASE WHEN pbRatio IS NULL OR isnan(pbRatio) THEN NULL WHEN pbRatio < 1 THEN 'cheap' ELSE 'neutral' END AS pb_band,
  CASE WHEN eps IS NULL OR isnan(eps) THEN NULL WHEN eps < 0 THEN 'loss_making' ELSE 'neutral' END AS eps_band,
  CASE WHEN price IS NULL OR isnan(price) OR high_52week IS NULL OR isnan(high_52week) THEN NULL
       ELSE price >= 0.95 * high_52week END AS near_high,
  CASE WHEN price IS NULL OR isnan(price) OR low_52week IS NULL OR isnan(low_52week) THEN NULL
       ELSE price <= 1.05 * low_52week END AS near_low
FROM staged_ticks
