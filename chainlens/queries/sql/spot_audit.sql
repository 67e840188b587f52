WITH cleaned AS (
  SELECT price_id, (CASE WHEN replace(upper(trim(symbol, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))), '$', '') = 'SPX' THEN '$SPX' ELSE upper(trim(symbol, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))) END) AS symbol, snapshot_date, expiry, spot FROM spot_prices
),
verdicts AS (
  SELECT symbol, snapshot_date, expiry, count(DISTINCT spot) AS n_spots FROM cleaned
  WHERE spot IS NOT NULL AND NOT (lower(CAST(spot AS VARCHAR)) IN ('nan', '-nan')) AND NOT (lower(CAST(spot AS VARCHAR)) IN ('inf', '-inf', 'infinity', '-infinity')) AND spot > 0
  GROUP BY symbol, snapshot_date, expiry
)
SELECT c.price_id, c.symbol,
  CASE WHEN c.spot IS NULL THEN 'missing'
       WHEN (lower(CAST(c.spot AS VARCHAR)) IN ('nan', '-nan')) OR (lower(CAST(c.spot AS VARCHAR)) IN ('inf', '-inf', 'infinity', '-infinity')) THEN 'non_finite'
       WHEN c.spot <= 0 THEN 'non_positive'
       WHEN v.n_spots > 1 THEN 'conflict'
       ELSE 'ok' END AS status
FROM cleaned c LEFT JOIN verdicts v
  ON v.symbol IS NOT DISTINCT FROM c.symbol AND v.snapshot_date IS NOT DISTINCT FROM c.snapshot_date
 AND v.expiry IS NOT DISTINCT FROM c.expiry
