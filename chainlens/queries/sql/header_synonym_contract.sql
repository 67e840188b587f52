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
expected AS (
  SELECT 'quotes' AS kind, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS position, unnest(l) AS name FROM (SELECT ['type', 'last', 'bid', 'ask', 'change', 'volume', 'open int', 'iv', 'last trade', 'strike', 'type', 'last', 'bid', 'ask', 'change', 'volume', 'open int', 'iv', 'last trade'] AS l)
  UNION ALL
  SELECT 'greeks' AS kind, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS position, unnest(l) AS name FROM (SELECT ['last', 'theor.', 'iv', 'delta', 'gamma', 'theta', 'vega', 'last trade', 'strike', 'last', 'theor.', 'iv', 'delta', 'gamma', 'theta', 'vega', 'last trade'] AS l)
),
accepted_names AS (
  SELECT kind, position, name FROM expected
  UNION
  SELECT file_kind AS kind, CAST(position AS INTEGER) AS position, lower(synonym) AS name FROM header_synonyms
),
header_cells AS (
  SELECT file_id, CAST(generate_subscripts(cells, 1) - 1 AS INTEGER) AS position, lower(trim(unnest(cells), (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))) AS cell
  FROM header_lines
),
cell_ok AS (
  SELECT k.file_id, count(*) AS n_cells,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM accepted_names a WHERE a.kind = k.kind AND a.position = hc.position AND a.name = hc.cell)) AS n_ok
  FROM keys k JOIN header_cells hc ON hc.file_id = k.file_id
  GROUP BY k.file_id
)
SELECT k.file_id, k.kind, CAST(coalesce(len(h.cells), 0) AS INTEGER) AS n_columns,
  coalesce(len(h.cells) = CASE k.kind WHEN 'quotes' THEN 19 ELSE 17 END AND len(h.cells) > 0 AND co.n_ok = co.n_cells, false) AS passes
FROM keys k LEFT JOIN header_lines h USING (file_id) LEFT JOIN cell_ok co ON co.file_id = k.file_id
