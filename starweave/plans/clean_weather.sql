WITH usable AS (
    SELECT * FROM city_temps
    WHERE AverageTemperature IS NOT NULL AND AverageTemperature <> 'NaN'
),
ranked_weather AS (
    SELECT *, row_number() OVER (
        PARTITION BY City, Country
        ORDER BY dt NULLS FIRST, AverageTemperature NULLS FIRST,
                 AverageTemperatureUncertainty NULLS FIRST, Latitude NULLS FIRST,
                 Longitude NULLS FIRST) AS rn
    FROM usable
),
clean_weather AS (
    SELECT dt, AverageTemperature, AverageTemperatureUncertainty, City, Country, Latitude, Longitude
    FROM ranked_weather WHERE rn = 1
)
SELECT * FROM clean_weather
