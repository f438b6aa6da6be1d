-- needs: seasonal_correlation_rows
SELECT channel, period, r, n FROM season_corr
