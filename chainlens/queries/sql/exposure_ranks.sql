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
priced AS (
  SELECT s.*, coalesce(pe.spot, pd.spot) AS S
  FROM scanned s
  LEFT JOIN accepted_prices pe ON pe.symbol = s.symbol AND pe.snapshot_date = s.snapshot_date AND pe.expiry = s.expiry
  LEFT JOIN accepted_prices pd ON pd.symbol = s.symbol AND pd.snapshot_date = s.snapshot_date AND pd.expiry IS NULL
),
filled AS (
  SELECT *, coalesce(call_delta, 0.0) AS f_call_delta, coalesce(call_gamma, 0.0) AS f_call_gamma, coalesce(call_theta, 0.0) AS f_call_theta, coalesce(call_vanna, 0.0) AS f_call_vanna, coalesce(call_oi, 0.0) AS f_call_oi, coalesce(call_iv, 0.0) AS f_call_iv, coalesce(put_delta, 0.0) AS f_put_delta, coalesce(put_gamma, 0.0) AS f_put_gamma, coalesce(put_theta, 0.0) AS f_put_theta, coalesce(put_vanna, 0.0) AS f_put_vanna, coalesce(put_oi, 0.0) AS f_put_oi, coalesce(put_iv, 0.0) AS f_put_iv
  FROM priced
),
measured AS (
  SELECT *,
    f_call_gamma * (S * S) * f_call_oi * 100.0 AS call_gex, f_put_gamma * (S * S) * f_put_oi * 100.0 AS put_gex,
    f_call_delta * S * f_call_oi * 100.0 AS call_dex, f_put_delta * S * f_put_oi * 100.0 AS put_dex,
    f_call_vanna * f_call_oi * 100.0 AS call_vex, f_put_vanna * f_put_oi * 100.0 AS put_vex,
    f_call_theta * f_call_oi * 100.0 AS call_theta_exp, f_put_theta * f_put_oi * 100.0 AS put_theta_exp,
    f_call_iv * f_call_oi AS call_ivxoi, f_put_iv * f_put_oi AS put_ivxoi,
    abs(strike - S) AS distance_to_spot, f_call_oi - f_put_oi AS oi_imbalance
  FROM filled
),
combined AS (
  SELECT *, call_gex - put_gex AS net_gex, call_gex + put_gex AS total_gex, call_dex - put_dex AS net_dex,
    call_vex - put_vex AS net_vex, call_theta_exp - put_theta_exp AS net_tex, call_theta_exp + put_theta_exp AS net_theta_exp,
    call_ivxoi + put_ivxoi AS ivxoi, distance_to_spot / (S + 0.000000001) AS rel_dist
  FROM measured
)
SELECT row_id, CASE WHEN net_gex IS NOT NULL THEN rank() OVER (PARTITION BY symbol, snapshot_date ORDER BY abs(net_gex) DESC NULLS LAST) END AS net_gex_rank, CASE WHEN net_dex IS NOT NULL THEN rank() OVER (PARTITION BY symbol, snapshot_date ORDER BY abs(net_dex) DESC NULLS LAST) END AS net_dex_rank, CASE WHEN net_vex IS NOT NULL THEN rank() OVER (PARTITION BY symbol, snapshot_date ORDER BY abs(net_vex) DESC NULLS LAST) END AS net_vex_rank, CASE WHEN net_theta_exp IS NOT NULL THEN rank() OVER (PARTITION BY symbol, snapshot_date ORDER BY abs(net_theta_exp) DESC NULLS LAST) END AS net_theta_rank, CASE WHEN ivxoi IS NOT NULL THEN rank() OVER (PARTITION BY symbol, snapshot_date ORDER BY abs(ivxoi) DESC NULLS LAST) END AS ivxoi_rank, CASE WHEN oi_imbalance IS NOT NULL THEN rank() OVER (PARTITION BY symbol, snapshot_date ORDER BY abs(oi_imbalance) DESC NULLS LAST) END AS oi_imbalance_rank FROM combined
