SELECT price_id, symbol AS symbol_raw, (CASE WHEN replace(upper(trim(symbol, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))), '$', '') = 'SPX' THEN '$SPX' ELSE upper(trim(symbol, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))) END) AS symbol FROM spot_prices
