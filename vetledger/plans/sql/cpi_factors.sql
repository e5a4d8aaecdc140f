, f AS (
    SELECT a.yr, product(1 + b.rate::DOUBLE) AS factor FROM cpi_rates a JOIN cpi_rates b ON b.yr >= a.yr GROUP BY a.yr
)
SELECT yr, round(factor, 6)::DECIMAL(12,6) AS factor FROM f
