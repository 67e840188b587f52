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
)
SELECT * FROM projected
