WITH z AS (SELECT geolocation_zip_code_prefix AS zip, count(*) AS samples,
       sum(CAST(geolocation_lat * 100000000 AS HUGEINT)) AS slat, count(geolocation_lat) AS nlat,
       sum(CAST(geolocation_lng * 100000000 AS HUGEINT)) AS slng, count(geolocation_lng) AS nlng
       FROM geolocation GROUP BY 1),
zc AS (SELECT zip, samples,
       CAST(CAST(sign(slat) * ((2*abs(slat) + nlat) // (2*nlat)) AS DECIMAL(38,0)) * 0.00000001 AS DECIMAL(12,8)) AS lat,
       CAST(CAST(sign(slng) * ((2*abs(slng) + nlng) // (2*nlng)) AS DECIMAL(38,0)) * 0.00000001 AS DECIMAL(12,8)) AS lng
       FROM z)
SELECT c.*, zc.lat, zc.lng FROM customers c LEFT JOIN zc ON zc.zip = c.customer_zip_code_prefix
