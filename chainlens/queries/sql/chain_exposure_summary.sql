WITH catalog AS (
  SELECT file_id, path, file_name, modified_at, size_bytes
  FROM export_files
  WHERE path = '/landing/' || file_name AND suffix(file_name, '.csv')
),
named AS (
  SELECT *,
    CASE WHEN regexp_full_match(file_name, '(?i)(.+)-options-exp-(\d{4}-\d{2}-\d{2})-.*-side-by-side-(\d{2}-\d{2}-\d{4})(-\d+)?\.csv') THEN 'quotes'
         WHEN regexp_full_match(file_name, '(?i)(.+)-volatility-greeks-exp-(\d{4}-\d{2}-\d{2})-.*-(\d{2}-\d{2}-\d{4})(-\d+)?\.csv') THEN 'greeks' END AS kind
  FROM catalog
),
grouped AS (
  SELECT file_id, kind, path, modified_at,
    CASE kind WHEN 'quotes' THEN regexp_extract(file_name, '(?i)^(.+)-options-exp-(\d{4}-\d{2}-\d{2})-.*-side-by-side-(\d{2}-\d{2}-\d{4})(-\d+)?\.csv$', 1) ELSE regexp_extract(file_name, '(?i)^(.+)-volatility-greeks-exp-(\d{4}-\d{2}-\d{2})-.*-(\d{2}-\d{2}-\d{4})(-\d+)?\.csv$', 1) END AS g1,
    CASE kind WHEN 'quotes' THEN regexp_extract(file_name, '(?i)^(.+)-options-exp-(\d{4}-\d{2}-\d{2})-.*-side-by-side-(\d{2}-\d{2}-\d{4})(-\d+)?\.csv$', 2) ELSE regexp_extract(file_name, '(?i)^(.+)-volatility-greeks-exp-(\d{4}-\d{2}-\d{2})-.*-(\d{2}-\d{2}-\d{4})(-\d+)?\.csv$', 2) END AS g2,
    CASE kind WHEN 'quotes' THEN regexp_extract(file_name, '(?i)^(.+)-options-exp-(\d{4}-\d{2}-\d{2})-.*-side-by-side-(\d{2}-\d{2}-\d{4})(-\d+)?\.csv$', 3) ELSE regexp_extract(file_name, '(?i)^(.+)-volatility-greeks-exp-(\d{4}-\d{2}-\d{2})-.*-(\d{2}-\d{2}-\d{4})(-\d+)?\.csv$', 3) END AS g3
  FROM named WHERE kind IS NOT NULL
),
keys AS (
  SELECT file_id, kind, g1 AS raw_ticker, (CASE WHEN replace(upper(trim(g1, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))), '$', '') = 'SPX' THEN '$SPX' ELSE upper(trim(g1, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))) END) AS symbol, (CASE WHEN regexp_full_match(g2, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(g2, '%Y-%m-%d') AS DATE) END) AS expiry,
         (CASE WHEN regexp_full_match(g3, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(g3, '%m-%d-%Y') AS DATE) END) AS snapshot_date, g3 AS run_date_text, path, modified_at
  FROM grouped
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, expiry, snapshot_date, kind ORDER BY modified_at DESC, path DESC) AS rn,
         count(*) OVER (PARTITION BY symbol, expiry, snapshot_date, kind) AS n_versions
  FROM keys WHERE expiry IS NOT NULL AND snapshot_date IS NOT NULL
),
newest AS (
  SELECT symbol, expiry, snapshot_date, kind, file_id, n_versions FROM ranked WHERE rn = 1
),
chosen AS (
  SELECT symbol, expiry, snapshot_date,
    max(CASE WHEN kind = 'quotes' THEN file_id END) AS quotes_file_id,
    max(CASE WHEN kind = 'greeks' THEN file_id END) AS greeks_file_id
  FROM newest GROUP BY symbol, expiry, snapshot_date
),
pairs AS (
  SELECT symbol, expiry, snapshot_date,
    symbol || '_' || strftime(expiry, '%Y-%m-%d') || '_' || strftime(snapshot_date, '%Y-%m-%d') AS pair_id,
    quotes_file_id, greeks_file_id
  FROM chosen WHERE quotes_file_id IS NOT NULL AND greeks_file_id IS NOT NULL
),
cells AS (
  SELECT file_id, line_no,
    list_transform(regexp_extract_all(text || ',', '((?:"[^"]*"|[^,"]|")*),', 1), lambda c: replace(c, '"', '')) AS cells
  FROM export_lines
),
header_lines AS (SELECT file_id, cells FROM cells WHERE line_no = 1),
headers AS (
  SELECT k.file_id, k.kind, CAST(coalesce(len(h.cells), 0) AS INTEGER) AS n_columns,
    coalesce(list_transform(h.cells, lambda c: lower(trim(c, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))))) =
      CASE k.kind WHEN 'quotes' THEN ['type', 'last', 'bid', 'ask', 'change', 'volume', 'open int', 'iv', 'last trade', 'strike', 'type', 'last', 'bid', 'ask', 'change', 'volume', 'open int', 'iv', 'last trade'] ELSE ['last', 'theor.', 'iv', 'delta', 'gamma', 'theta', 'vega', 'last trade', 'strike', 'last', 'theor.', 'iv', 'delta', 'gamma', 'theta', 'vega', 'last trade'] END, false) AS passes
  FROM keys k LEFT JOIN header_lines h USING (file_id)
),
ragged AS (
  SELECT k.file_id, k.kind, count(*) AS n_long,
    (SELECT CAST(max(len(c2.cells)) AS INTEGER) FROM cells c2 WHERE c2.file_id = k.file_id AND c2.line_no > 1) AS max_cells
  FROM keys k JOIN cells c ON c.file_id = k.file_id
  WHERE c.line_no > 1 AND len(c.cells) > CASE k.kind WHEN 'quotes' THEN 19 ELSE 17 END
  GROUP BY k.file_id, k.kind
),
accepted AS (
  SELECT p.* FROM pairs p
  JOIN headers hq ON hq.file_id = p.quotes_file_id AND hq.passes
  JOIN headers hg ON hg.file_id = p.greeks_file_id AND hg.passes
  WHERE p.quotes_file_id NOT IN (SELECT file_id FROM ragged)
    AND p.greeks_file_id NOT IN (SELECT file_id FROM ragged)
),
quote_lines AS (
  SELECT a.symbol, a.snapshot_date, a.expiry, c.file_id, c.line_no, (CASE WHEN regexp_full_match(trim(replace(cells[10], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(cells[10], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS strike, (CASE WHEN regexp_full_match(trim(replace(cells[6], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(cells[6], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS call_volume, (CASE WHEN regexp_full_match(trim(replace(cells[7], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(cells[7], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS call_oi, (CASE WHEN regexp_full_match(trim(replace(cells[8], '%', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(cells[8], '%', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) / 100 END) AS call_iv, (CASE WHEN regexp_full_match(trim(replace(cells[16], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(cells[16], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS put_volume, (CASE WHEN regexp_full_match(trim(replace(cells[17], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(cells[17], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS put_oi, (CASE WHEN regexp_full_match(trim(replace(cells[18], '%', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(cells[18], '%', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) / 100 END) AS put_iv
  FROM accepted a JOIN cells c ON c.file_id = a.quotes_file_id WHERE c.line_no > 1
),
greek_lines AS (
  SELECT a.symbol, a.snapshot_date, a.expiry, c.file_id, c.line_no, (CASE WHEN regexp_full_match(trim(replace(cells[9], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(cells[9], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS strike, (CASE WHEN regexp_full_match(trim(replace(cells[3], '%', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(cells[3], '%', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) / 100 END) AS call_iv, (CASE WHEN regexp_full_match(trim(replace(cells[4], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(cells[4], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS call_delta, (CASE WHEN regexp_full_match(trim(replace(cells[5], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(cells[5], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS call_gamma, (CASE WHEN regexp_full_match(trim(replace(cells[6], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(cells[6], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS call_theta, (CASE WHEN regexp_full_match(trim(replace(cells[7], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(cells[7], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS call_vega, (CASE WHEN regexp_full_match(trim(replace(cells[12], '%', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(cells[12], '%', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) / 100 END) AS put_iv, (CASE WHEN regexp_full_match(trim(replace(cells[13], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(cells[13], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS put_delta, (CASE WHEN regexp_full_match(trim(replace(cells[14], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(cells[14], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS put_gamma, (CASE WHEN regexp_full_match(trim(replace(cells[15], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(cells[15], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS put_theta, (CASE WHEN regexp_full_match(trim(replace(cells[16], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(replace(cells[16], ',', ''), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS put_vega
  FROM accepted a JOIN cells c ON c.file_id = a.greeks_file_id WHERE c.line_no > 1
),
joined AS (
  SELECT q.symbol, q.snapshot_date, q.expiry, q.strike,
    q.file_id AS q_file_id, q.line_no AS q_line_no, g.file_id AS g_file_id, g.line_no AS g_line_no,
    q.call_volume AS q_call_volume, q.call_oi AS q_call_oi, q.call_iv AS q_call_iv,
    q.put_volume AS q_put_volume, q.put_oi AS q_put_oi, q.put_iv AS q_put_iv,
    g.call_iv AS g_call_iv, g.call_delta, g.call_gamma, g.call_theta, g.call_vega,
    g.put_iv AS g_put_iv, g.put_delta, g.put_gamma, g.put_theta, g.put_vega
  FROM quote_lines q JOIN greek_lines g
    ON q.symbol = g.symbol AND q.snapshot_date = g.snapshot_date AND q.expiry = g.expiry AND q.strike = g.strike
  WHERE q.strike IS NOT NULL AND g.strike IS NOT NULL
),
projected AS (
  SELECT symbol, snapshot_date, expiry, CAST(NULL AS DOUBLE) AS spot, strike,
    call_delta, call_gamma, call_theta, q_call_oi AS call_oi, q_call_volume AS call_volume,
    coalesce(g_call_iv, q_call_iv) AS call_iv, CAST(NULL AS DOUBLE) AS call_vanna,
    put_delta, put_gamma, put_theta, q_put_oi AS put_oi, q_put_volume AS put_volume,
    coalesce(g_put_iv, q_put_iv) AS put_iv, CAST(NULL AS DOUBLE) AS put_vanna, call_vega, put_vega
  FROM joined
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
  SELECT s.* EXCLUDE (spot), coalesce(pe.spot, pd.spot) AS spot, coalesce(pe.spot, pd.spot) AS S
  FROM projected s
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
),
exposure_ranked AS (SELECT *, CASE WHEN net_gex IS NOT NULL THEN rank() OVER (PARTITION BY symbol, snapshot_date, expiry ORDER BY abs(net_gex) DESC NULLS LAST) END AS net_gex_rank, CASE WHEN net_dex IS NOT NULL THEN rank() OVER (PARTITION BY symbol, snapshot_date, expiry ORDER BY abs(net_dex) DESC NULLS LAST) END AS net_dex_rank, CASE WHEN net_vex IS NOT NULL THEN rank() OVER (PARTITION BY symbol, snapshot_date, expiry ORDER BY abs(net_vex) DESC NULLS LAST) END AS net_vex_rank, CASE WHEN net_theta_exp IS NOT NULL THEN rank() OVER (PARTITION BY symbol, snapshot_date, expiry ORDER BY abs(net_theta_exp) DESC NULLS LAST) END AS net_theta_rank, CASE WHEN ivxoi IS NOT NULL THEN rank() OVER (PARTITION BY symbol, snapshot_date, expiry ORDER BY abs(ivxoi) DESC NULLS LAST) END AS ivxoi_rank, CASE WHEN oi_imbalance IS NOT NULL THEN rank() OVER (PARTITION BY symbol, snapshot_date, expiry ORDER BY abs(oi_imbalance) DESC NULLS LAST) END AS oi_imbalance_rank FROM combined),
priced_exposures AS (
SELECT symbol, snapshot_date, expiry, (round_even(CASE WHEN (lower(CAST(spot AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE spot END * 1000, 0) / 1000 + 0.0) AS spot, (round_even(CASE WHEN (lower(CAST(strike AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE strike END * 1000, 0) / 1000 + 0.0) AS strike, (round_even(CASE WHEN (lower(CAST(call_delta AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_delta END * 1000, 0) / 1000 + 0.0) AS call_delta, (round_even(CASE WHEN (lower(CAST(call_gamma AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_gamma END * 1000, 0) / 1000 + 0.0) AS call_gamma, (round_even(CASE WHEN (lower(CAST(call_theta AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_theta END * 1000, 0) / 1000 + 0.0) AS call_theta, (round_even(CASE WHEN (lower(CAST(call_oi AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_oi END * 1000, 0) / 1000 + 0.0) AS call_oi, (round_even(CASE WHEN (lower(CAST(call_volume AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_volume END * 1000, 0) / 1000 + 0.0) AS call_volume, (round_even(CASE WHEN (lower(CAST(call_iv AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_iv END * 1000, 0) / 1000 + 0.0) AS call_iv, (round_even(CASE WHEN (lower(CAST(call_vanna AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_vanna END * 1000, 0) / 1000 + 0.0) AS call_vanna, (round_even(CASE WHEN (lower(CAST(put_delta AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_delta END * 1000, 0) / 1000 + 0.0) AS put_delta, (round_even(CASE WHEN (lower(CAST(put_gamma AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_gamma END * 1000, 0) / 1000 + 0.0) AS put_gamma, (round_even(CASE WHEN (lower(CAST(put_theta AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_theta END * 1000, 0) / 1000 + 0.0) AS put_theta, (round_even(CASE WHEN (lower(CAST(put_oi AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_oi END * 1000, 0) / 1000 + 0.0) AS put_oi, (round_even(CASE WHEN (lower(CAST(put_volume AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_volume END * 1000, 0) / 1000 + 0.0) AS put_volume, (round_even(CASE WHEN (lower(CAST(put_iv AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_iv END * 1000, 0) / 1000 + 0.0) AS put_iv, (round_even(CASE WHEN (lower(CAST(put_vanna AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_vanna END * 1000, 0) / 1000 + 0.0) AS put_vanna, (round_even(CASE WHEN (lower(CAST(call_vega AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_vega END * 1000, 0) / 1000 + 0.0) AS call_vega, (round_even(CASE WHEN (lower(CAST(put_vega AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_vega END * 1000, 0) / 1000 + 0.0) AS put_vega, (round_even(CASE WHEN (lower(CAST(call_gex AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_gex END * 1000, 0) / 1000 + 0.0) AS call_gex, (round_even(CASE WHEN (lower(CAST(put_gex AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_gex END * 1000, 0) / 1000 + 0.0) AS put_gex, (round_even(CASE WHEN (lower(CAST(net_gex AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE net_gex END * 1000, 0) / 1000 + 0.0) AS net_gex, (round_even(CASE WHEN (lower(CAST(total_gex AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE total_gex END * 1000, 0) / 1000 + 0.0) AS total_gex, (round_even(CASE WHEN (lower(CAST(call_dex AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_dex END * 1000, 0) / 1000 + 0.0) AS call_dex, (round_even(CASE WHEN (lower(CAST(put_dex AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_dex END * 1000, 0) / 1000 + 0.0) AS put_dex, (round_even(CASE WHEN (lower(CAST(net_dex AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE net_dex END * 1000, 0) / 1000 + 0.0) AS net_dex, (round_even(CASE WHEN (lower(CAST(call_vex AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_vex END * 1000, 0) / 1000 + 0.0) AS call_vex, (round_even(CASE WHEN (lower(CAST(put_vex AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_vex END * 1000, 0) / 1000 + 0.0) AS put_vex, (round_even(CASE WHEN (lower(CAST(net_vex AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE net_vex END * 1000, 0) / 1000 + 0.0) AS net_vex, (round_even(CASE WHEN (lower(CAST(call_theta_exp AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_theta_exp END * 1000, 0) / 1000 + 0.0) AS call_theta_exp, (round_even(CASE WHEN (lower(CAST(put_theta_exp AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_theta_exp END * 1000, 0) / 1000 + 0.0) AS put_theta_exp, (round_even(CASE WHEN (lower(CAST(net_tex AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE net_tex END * 1000, 0) / 1000 + 0.0) AS net_tex, (round_even(CASE WHEN (lower(CAST(net_theta_exp AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE net_theta_exp END * 1000, 0) / 1000 + 0.0) AS net_theta_exp, (round_even(CASE WHEN (lower(CAST(call_ivxoi AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_ivxoi END * 1000, 0) / 1000 + 0.0) AS call_ivxoi, (round_even(CASE WHEN (lower(CAST(put_ivxoi AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_ivxoi END * 1000, 0) / 1000 + 0.0) AS put_ivxoi, (round_even(CASE WHEN (lower(CAST(ivxoi AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ivxoi END * 1000, 0) / 1000 + 0.0) AS ivxoi, (round_even(CASE WHEN (lower(CAST(distance_to_spot AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE distance_to_spot END * 1000, 0) / 1000 + 0.0) AS distance_to_spot, (round_even(CASE WHEN (lower(CAST(rel_dist AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE rel_dist END * 1000, 0) / 1000 + 0.0) AS rel_dist, (round_even(CASE WHEN (lower(CAST(oi_imbalance AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE oi_imbalance END * 1000, 0) / 1000 + 0.0) AS oi_imbalance, net_gex_rank, net_dex_rank, net_vex_rank, net_theta_rank, ivxoi_rank, oi_imbalance_rank FROM exposure_ranked
)
SELECT symbol, snapshot_date, expiry, count(*) AS n_rows, max(spot) AS spot,
  sum(net_gex) AS net_gex, sum(net_dex) AS net_dex, sum(net_theta_exp) AS net_theta_exp,
  sum(ivxoi) AS ivxoi, sum(call_oi) AS call_oi, sum(put_oi) AS put_oi
FROM priced_exposures GROUP BY symbol, snapshot_date, expiry
