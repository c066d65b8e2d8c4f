-- uses: traffic_by_hour
FROM traffic_by_hour
