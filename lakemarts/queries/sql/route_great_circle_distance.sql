-- Each route's metered distance, and the arc over the chord between its zones' centres.
WITH points AS (
    SELECT locationid,
           [cos(radians(latitude)) * cos(radians(longitude)),
            cos(radians(latitude)) * sin(radians(longitude)), sin(radians(latitude))] AS xyz
    FROM zone_centroids
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
routes AS (
    SELECT pulocationid, dolocationid, count(*) AS trip_count,
           avg(trip_distance) AS avg_distance_miles
    FROM trips
    GROUP BY ALL
)
SELECT routes.*, 3961 * 2 * asin(list_distance(origin.xyz, target.xyz) / 2) AS straight_miles,
       straight_miles * 1.60934 AS straight_km
FROM routes
LEFT JOIN points AS origin ON pulocationid = origin.locationid
LEFT JOIN points AS target ON dolocationid = target.locationid
