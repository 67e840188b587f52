WITH resolved AS (
  SELECT cell_id, sheet_id, row_no, expiry, spot, strike, call_delta, puts_delta AS put_delta, call_gamma, put_gamma,
    call_open_interest AS call_oi, puts_open_interest AS put_oi, call_vega, put_vega
  FROM score_sheets
)
SELECT * FROM resolved
