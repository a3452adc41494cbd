WITH points AS (
    SELECT *,
           count(geolocation_city) OVER (PARTITION BY geolocation_zip_code_prefix, geolocation_city)
               AS city_votes,
           count(geolocation_state) OVER (PARTITION BY geolocation_zip_code_prefix, geolocation_state)
               AS state_votes
    FROM ${dedupe_geolocation} WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180
)
SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS points,
       median(geolocation_lat) AS lat, median(geolocation_lng) AS lng,
       first(geolocation_city ORDER BY city_votes DESC, geolocation_city) AS city,
       first(geolocation_state ORDER BY state_votes DESC, geolocation_state) AS state
FROM points GROUP BY ALL
