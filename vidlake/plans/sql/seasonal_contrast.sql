-- needs: seasonal_correlation_rows
, wide AS (
  SELECT channel, max(CASE WHEN period = 'escolar' THEN r END) AS r_escolar,
         max(CASE WHEN period = 'vacaciones' THEN r END) AS r_vacaciones
  FROM season_corr WHERE n >= 20 GROUP BY channel
), ranked AS (
  SELECT channel, r_escolar, r_vacaciones, greatest(abs(r_escolar), abs(r_vacaciones)) AS strength
  FROM wide WHERE r_escolar IS NOT NULL AND r_vacaciones IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY strength DESC, channel) AS INTEGER) AS rank, channel, r_escolar,
       r_vacaciones, strength
FROM ranked ORDER BY strength DESC, channel LIMIT 20
