SELECT row_id, stored_path, symbol, snapshot_date, expiry, (round_even(CASE WHEN (lower(CAST(spot AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE spot END * 1000, 0) / 1000 + 0.0) AS spot, (round_even(CASE WHEN (lower(CAST(strike AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE strike END * 1000, 0) / 1000 + 0.0) AS strike, (round_even(CASE WHEN (lower(CAST(call_delta AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_delta END * 1000, 0) / 1000 + 0.0) AS call_delta, (round_even(CASE WHEN (lower(CAST(call_gamma AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_gamma END * 1000, 0) / 1000 + 0.0) AS call_gamma, (round_even(CASE WHEN (lower(CAST(call_theta AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_theta END * 1000, 0) / 1000 + 0.0) AS call_theta, (round_even(CASE WHEN (lower(CAST(call_oi AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_oi END * 1000, 0) / 1000 + 0.0) AS call_oi, (round_even(CASE WHEN (lower(CAST(call_volume AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_volume END * 1000, 0) / 1000 + 0.0) AS call_volume, (round_even(CASE WHEN (lower(CAST(call_iv AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_iv END * 1000, 0) / 1000 + 0.0) AS call_iv, (round_even(CASE WHEN (lower(CAST(call_vanna AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_vanna END * 1000, 0) / 1000 + 0.0) AS call_vanna, (round_even(CASE WHEN (lower(CAST(put_delta AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_delta END * 1000, 0) / 1000 + 0.0) AS put_delta, (round_even(CASE WHEN (lower(CAST(put_gamma AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_gamma END * 1000, 0) / 1000 + 0.0) AS put_gamma, (round_even(CASE WHEN (lower(CAST(put_theta AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_theta END * 1000, 0) / 1000 + 0.0) AS put_theta, (round_even(CASE WHEN (lower(CAST(put_oi AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_oi END * 1000, 0) / 1000 + 0.0) AS put_oi, (round_even(CASE WHEN (lower(CAST(put_volume AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_volume END * 1000, 0) / 1000 + 0.0) AS put_volume, (round_even(CASE WHEN (lower(CAST(put_iv AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_iv END * 1000, 0) / 1000 + 0.0) AS put_iv, (round_even(CASE WHEN (lower(CAST(put_vanna AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_vanna END * 1000, 0) / 1000 + 0.0) AS put_vanna, (round_even(CASE WHEN (lower(CAST(call_vega AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE call_vega END * 1000, 0) / 1000 + 0.0) AS call_vega, (round_even(CASE WHEN (lower(CAST(put_vega AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE put_vega END * 1000, 0) / 1000 + 0.0) AS put_vega, written_at FROM chain_snapshots
