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
)
SELECT file_id, run_date_text, snapshot_date FROM keys
