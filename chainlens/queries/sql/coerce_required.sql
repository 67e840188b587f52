WITH resolved AS (
  SELECT cell_id, sheet_id, row_no, expiry, spot, strike, call_delta, puts_delta AS put_delta, call_gamma, put_gamma,
    call_open_interest AS call_oi, puts_open_interest AS put_oi, call_vega, put_vega
  FROM score_sheets
),
coerced AS (
  SELECT cell_id, sheet_id, row_no, (CASE WHEN regexp_full_match(expiry, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(expiry, '%Y-%m-%d') AS DATE) END) AS expiry, (CASE WHEN regexp_full_match(trim(spot, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(spot, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS spot, (CASE WHEN regexp_full_match(trim(strike, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(strike, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS strike, (CASE WHEN regexp_full_match(trim(call_delta, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(call_delta, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS call_delta, (CASE WHEN regexp_full_match(trim(put_delta, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(put_delta, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS put_delta, (CASE WHEN regexp_full_match(trim(call_gamma, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(call_gamma, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS call_gamma, (CASE WHEN regexp_full_match(trim(put_gamma, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(put_gamma, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS put_gamma, (CASE WHEN regexp_full_match(trim(call_oi, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(call_oi, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS call_oi, (CASE WHEN regexp_full_match(trim(put_oi, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(put_oi, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS put_oi, (CASE WHEN regexp_full_match(trim(call_vega, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(call_vega, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS call_vega, (CASE WHEN regexp_full_match(trim(put_vega, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(put_vega, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS DOUBLE) END) AS put_vega
  FROM resolved
)
SELECT * FROM coerced
