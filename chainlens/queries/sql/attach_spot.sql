WITH scanned AS (
  SELECT row_id, symbol, snapshot_date, expiry, (CASE WHEN (lower(CAST(spot AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE spot END) AS spot, (CASE WHEN (lower(CAST(strike AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE strike END) AS strike, (CASE WHEN (lower(CAST(call_delta AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_delta END) AS call_delta, (CASE WHEN (lower(CAST(call_gamma AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_gamma END) AS call_gamma, (CASE WHEN (lower(CAST(call_theta AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_theta END) AS call_theta, (CASE WHEN (lower(CAST(call_oi AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_oi END) AS call_oi, (CASE WHEN (lower(CAST(call_volume AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_volume END) AS call_volume, (CASE WHEN (lower(CAST(call_iv AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_iv END) AS call_iv, (CASE WHEN (lower(CAST(call_vanna AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_vanna END) AS call_vanna, (CASE WHEN (lower(CAST(put_delta AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_delta END) AS put_delta, (CASE WHEN (lower(CAST(put_gamma AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_gamma END) AS put_gamma, (CASE WHEN (lower(CAST(put_theta AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_theta END) AS put_theta, (CASE WHEN (lower(CAST(put_oi AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_oi END) AS put_oi, (CASE WHEN (lower(CAST(put_volume AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_volume END) AS put_volume, (CASE WHEN (lower(CAST(put_iv AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_iv END) AS put_iv, (CASE WHEN (lower(CAST(put_vanna AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_vanna END) AS put_vanna, (CASE WHEN (lower(CAST(call_vega AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_vega END) AS call_vega, (CASE WHEN (lower(CAST(put_vega AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_vega END) AS put_vega
  FROM chain_snapshots WHERE stored_path <> 'processing/options_unified_raw.csv'
),
cleaned AS (
  SELECT price_id, (CASE WHEN replace(upper(trim(symbol, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))), '$', '') = 'SPX' THEN '$SPX' ELSE upper(trim(symbol, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))) END) AS symbol, snapshot_date, expiry, spot FROM spot_prices
),
accepted_prices AS (
  SELECT symbol, snapshot_date, expiry, max(spot) AS spot FROM cleaned
  WHERE spot IS NOT NULL AND NOT (lower(CAST(spot AS VARCHAR)) IN ('nan', '-nan')) AND NOT (lower(CAST(spot AS VARCHAR)) IN ('inf', '-inf', 'infinity', '-infinity')) AND spot > 0
  GROUP BY symbol, snapshot_date, expiry HAVING count(DISTINCT spot) = 1
),
chain_keys AS (SELECT DISTINCT symbol, snapshot_date, expiry FROM scanned)
SELECT k.symbol, k.snapshot_date, k.expiry, coalesce(pe.spot, pd.spot) AS spot,
  CASE WHEN pe.spot IS NOT NULL THEN 'expiry' WHEN pd.spot IS NOT NULL THEN 'date' END AS spot_level
FROM chain_keys k
LEFT JOIN accepted_prices pe ON pe.symbol = k.symbol AND pe.snapshot_date = k.snapshot_date AND pe.expiry = k.expiry
LEFT JOIN accepted_prices pd ON pd.symbol = k.symbol AND pd.snapshot_date = k.snapshot_date AND pd.expiry IS NULL
