SELECT direction, country, count(*) AS flights
FROM {{enrich_flights}}
GROUP BY ALL
ORDER BY direction, flights DESC
