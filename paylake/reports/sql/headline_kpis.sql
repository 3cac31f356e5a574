-- uses: kpis_by_lookback
SELECT * EXCLUDE (lookback_days) FROM kpis_by_lookback WHERE lookback_days = 90
