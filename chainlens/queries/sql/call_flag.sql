WITH resolved AS (
  SELECT cell_id, sheet_id, row_no, expiry, spot, strike, call_delta, puts_delta AS put_delta, call_gamma, put_gamma,
    call_open_interest AS call_oi, puts_open_interest AS put_oi, call_vega, put_vega
  FROM score_sheets
),
coerced AS (
  SELECT cell_id, sheet_id, row_no, (CASE WHEN regexp_full_match(expiry, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(expiry, '%Y-%m-%d') AS DATE) END) AS expiry, (CASE WHEN regexp_full_match(trim(spot, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(spot, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS spot, (CASE WHEN regexp_full_match(trim(strike, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(strike, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS strike, (CASE WHEN regexp_full_match(trim(call_delta, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(call_delta, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS call_delta, (CASE WHEN regexp_full_match(trim(put_delta, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(put_delta, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS put_delta, (CASE WHEN regexp_full_match(trim(call_gamma, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(call_gamma, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS call_gamma, (CASE WHEN regexp_full_match(trim(put_gamma, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(put_gamma, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS put_gamma, (CASE WHEN regexp_full_match(trim(call_oi, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(call_oi, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS call_oi, (CASE WHEN regexp_full_match(trim(put_oi, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(put_oi, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS put_oi, (CASE WHEN regexp_full_match(trim(call_vega, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(call_vega, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS call_vega, (CASE WHEN regexp_full_match(trim(put_vega, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(put_vega, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS put_vega
  FROM resolved
),
domain AS (SELECT sheet_id, count_if((coalesce(call_oi < 0, false) OR coalesce(put_oi < 0, false) OR coalesce(call_gamma < 0, false) OR coalesce(put_gamma < 0, false))) AS n_negative FROM coerced GROUP BY sheet_id),
kept AS (SELECT c.* FROM coerced c JOIN domain d USING (sheet_id) WHERE d.n_negative = 0),
signed AS (
  SELECT *, CASE WHEN spot IS NOT NULL THEN greatest(0.0001 * spot, 0.01) END AS eps FROM kept
),
signs AS (
  SELECT *, CAST(CASE WHEN spot IS NULL OR strike IS NULL THEN NULL WHEN abs(spot - strike) < eps THEN 0
                 WHEN spot > strike THEN 1 ELSE -1 END AS INTEGER) AS sign_call FROM signed
),
metrics AS (
  SELECT *, -sign_call AS sign_put,
    -call_delta * call_oi * 100.0 AS call_dex, -put_delta * put_oi * 100.0 AS put_dex,
    CAST(sign_call AS DOUBLE) * call_gamma * call_oi * 100.0 AS call_gex,
    CAST(-sign_call AS DOUBLE) * put_gamma * put_oi * 100.0 AS put_gex,
    -call_vega * call_oi * 100.0 AS call_vega_expo, -put_vega * put_oi * 100.0 AS put_vega_expo,
    coalesce(call_delta BETWEEN 0 AND 1 AND put_delta BETWEEN -1 AND 0, false) AS delta_ok
  FROM signs
),
metrics2 AS (
  SELECT *, call_dex + put_dex AS dex, call_gex + put_gex AS gex, put_gex - call_gex AS gex_skew,
    call_vega_expo + put_vega_expo AS vega_expo, call_vega_expo + put_vega_expo AS vol_shock
  FROM metrics
),
elig AS (
  SELECT *, dex IS NOT NULL AND delta_ok AS dex_eligible, gex IS NOT NULL AS gex_eligible,
    gex_skew IS NOT NULL AS gex_skew_eligible, vol_shock IS NOT NULL AS vol_shock_eligible
  FROM metrics2
),
zs AS (
  SELECT *, CASE WHEN dex_eligible THEN CASE WHEN min(CASE WHEN dex_eligible THEN dex END) OVER g = max(CASE WHEN dex_eligible THEN dex END) OVER g
         OR stddev_pop(CASE WHEN dex_eligible THEN dex END) OVER g = 0 THEN 0.0
         ELSE (dex - avg(CASE WHEN dex_eligible THEN dex END) OVER g) / stddev_pop(CASE WHEN dex_eligible THEN dex END) OVER g END END AS dex_z, CASE WHEN gex_eligible THEN CASE WHEN min(CASE WHEN gex_eligible THEN gex END) OVER g = max(CASE WHEN gex_eligible THEN gex END) OVER g
         OR stddev_pop(CASE WHEN gex_eligible THEN gex END) OVER g = 0 THEN 0.0
         ELSE (gex - avg(CASE WHEN gex_eligible THEN gex END) OVER g) / stddev_pop(CASE WHEN gex_eligible THEN gex END) OVER g END END AS gex_z, CASE WHEN gex_skew_eligible THEN CASE WHEN min(CASE WHEN gex_skew_eligible THEN gex_skew END) OVER g = max(CASE WHEN gex_skew_eligible THEN gex_skew END) OVER g
         OR stddev_pop(CASE WHEN gex_skew_eligible THEN gex_skew END) OVER g = 0 THEN 0.0
         ELSE (gex_skew - avg(CASE WHEN gex_skew_eligible THEN gex_skew END) OVER g) / stddev_pop(CASE WHEN gex_skew_eligible THEN gex_skew END) OVER g END END AS gex_skew_z, CASE WHEN vol_shock_eligible THEN CASE WHEN min(CASE WHEN vol_shock_eligible THEN vol_shock END) OVER g = max(CASE WHEN vol_shock_eligible THEN vol_shock END) OVER g
         OR stddev_pop(CASE WHEN vol_shock_eligible THEN vol_shock END) OVER g = 0 THEN 0.0
         ELSE (vol_shock - avg(CASE WHEN vol_shock_eligible THEN vol_shock END) OVER g) / stddev_pop(CASE WHEN vol_shock_eligible THEN vol_shock END) OVER g END END AS vol_shock_z,
    coalesce(sum(dex) OVER g, 0.0) AS dex_total, coalesce(sum(gex) OVER g, 0.0) AS net_gex_total,
    coalesce(sum(gex_skew) OVER g, 0.0) AS gex_skew_total, coalesce(sum(vega_expo) OVER g, 0.0) AS vega_expo_total
  FROM elig
  WINDOW g AS (PARTITION BY sheet_id, expiry)
),
banded AS (SELECT *, CAST(CASE WHEN dex_z IS NULL THEN NULL WHEN dex_z <= -2 THEN 0 WHEN dex_z <= -1.5 THEN 1 WHEN dex_z <= -0.75 THEN 2 WHEN dex_z < 0.75 THEN 3 WHEN dex_z < 1.5 THEN 4 ELSE 5 END AS INTEGER) AS dex_band, CAST(CASE WHEN gex_z IS NULL THEN NULL WHEN gex_z <= -2 THEN 0 WHEN gex_z <= -1.5 THEN 1 WHEN gex_z <= -0.75 THEN 2 WHEN gex_z < 0.75 THEN 3 WHEN gex_z < 1.5 THEN 4 ELSE 5 END AS INTEGER) AS gex_band, CAST(CASE WHEN gex_skew_z IS NULL THEN NULL WHEN gex_skew_z <= -2 THEN 0 WHEN gex_skew_z <= -1.5 THEN 1 WHEN gex_skew_z <= -0.75 THEN 2 WHEN gex_skew_z < 0.75 THEN 3 WHEN gex_skew_z < 1.5 THEN 4 ELSE 5 END AS INTEGER) AS gex_skew_band, CAST(CASE WHEN vol_shock_z IS NULL THEN NULL WHEN vol_shock_z <= -2 THEN 0 WHEN vol_shock_z <= -1.5 THEN 1 WHEN vol_shock_z <= -0.75 THEN 2 WHEN vol_shock_z < 0.75 THEN 3 WHEN vol_shock_z < 1.5 THEN 4 ELSE 5 END AS INTEGER) AS vol_shock_band FROM zs),
labelled AS (
  SELECT b.*, CASE WHEN b.dex_z IS NULL THEN '' ELSE coalesce(l_dex.meaning, '') END AS dex_meaning, CASE WHEN b.dex_z IS NULL THEN '' ELSE coalesce(l_dex.csp_action, '') END AS dex_csp_action, CASE WHEN b.dex_z IS NULL THEN '' ELSE coalesce(l_dex.cc_action, '') END AS dex_cc_action, CASE WHEN b.dex_z IS NULL THEN '' ELSE coalesce(l_dex.equity_action, '') END AS dex_equity_action, CASE WHEN b.gex_z IS NULL THEN '' ELSE coalesce(l_gex.meaning, '') END AS gex_meaning, CASE WHEN b.gex_z IS NULL THEN '' ELSE coalesce(l_gex.csp_action, '') END AS gex_csp_action, CASE WHEN b.gex_z IS NULL THEN '' ELSE coalesce(l_gex.cc_action, '') END AS gex_cc_action, CASE WHEN b.gex_z IS NULL THEN '' ELSE coalesce(l_gex.equity_action, '') END AS gex_equity_action, CASE WHEN b.gex_skew_z IS NULL THEN '' ELSE coalesce(l_gex_skew.meaning, '') END AS gex_skew_meaning, CASE WHEN b.gex_skew_z IS NULL THEN '' ELSE coalesce(l_gex_skew.csp_action, '') END AS gex_skew_csp_action, CASE WHEN b.gex_skew_z IS NULL THEN '' ELSE coalesce(l_gex_skew.cc_action, '') END AS gex_skew_cc_action, CASE WHEN b.gex_skew_z IS NULL THEN '' ELSE coalesce(l_gex_skew.equity_action, '') END AS gex_skew_equity_action, CASE WHEN b.vol_shock_z IS NULL THEN '' ELSE coalesce(l_vol_shock.meaning, '') END AS vol_shock_meaning, CASE WHEN b.vol_shock_z IS NULL THEN '' ELSE coalesce(l_vol_shock.csp_action, '') END AS vol_shock_csp_action, CASE WHEN b.vol_shock_z IS NULL THEN '' ELSE coalesce(l_vol_shock.cc_action, '') END AS vol_shock_cc_action, CASE WHEN b.vol_shock_z IS NULL THEN '' ELSE coalesce(l_vol_shock.equity_action, '') END AS vol_shock_equity_action
  FROM banded b LEFT JOIN band_labels l_dex ON l_dex.metric = 'dex' AND l_dex.band = b.dex_band LEFT JOIN band_labels l_gex ON l_gex.metric = 'gex' AND l_gex.band = b.gex_band LEFT JOIN band_labels l_gex_skew ON l_gex_skew.metric = 'gex_skew' AND l_gex_skew.band = b.gex_skew_band LEFT JOIN band_labels l_vol_shock ON l_vol_shock.metric = 'vol_shock' AND l_vol_shock.band = b.vol_shock_band
),
based AS (SELECT *, CASE WHEN coalesce(dex_z <= -1.5, false) OR coalesce(gex_z <= -1.5, false) OR coalesce(vol_shock_z >= 1.5, false)
           OR (coalesce(vol_shock_z <= -2, false) AND NOT (coalesce(dex_z >= 0, false) AND coalesce(gex_z >= 0, false))) THEN 'CSP_NO'
      WHEN dex_z IS NULL OR gex_z IS NULL OR gex_skew_z IS NULL OR vol_shock_z IS NULL THEN 'CSP_CONDITIONAL'
      ELSE 'CSP_OK' END AS csp_base, CASE WHEN coalesce(dex_z >= 1.5, false) OR coalesce(vol_shock_z >= 1.5, false) THEN 'CC_NO'
      WHEN coalesce(gex_z <= -1.5, false) OR dex_z IS NULL OR gex_z IS NULL OR gex_skew_z IS NULL OR vol_shock_z IS NULL THEN 'CC_CONDITIONAL'
      ELSE 'CC_OK' END AS cc_base FROM labelled),
flagged AS (
  SELECT *,
    CASE WHEN coalesce(gex_skew_z <= -1.5, false) THEN CASE WHEN csp_base = 'CSP_OK' THEN 'CSP_CONDITIONAL' ELSE 'CSP_NO' END
         WHEN csp_base = 'CSP_CONDITIONAL' AND coalesce(gex_skew_z >= 0.75, false) THEN 'CSP_OK' ELSE csp_base END AS csp_flag,
    CASE WHEN coalesce(gex_skew_z >= 1.5, false) THEN CASE WHEN cc_base = 'CC_OK' THEN 'CC_CONDITIONAL' ELSE 'CC_NO' END
         WHEN cc_base = 'CC_CONDITIONAL' AND coalesce(gex_skew_z <= -0.75, false) THEN 'CC_OK' ELSE cc_base END AS cc_flag
  FROM based
)
SELECT cell_id, cc_flag FROM flagged
