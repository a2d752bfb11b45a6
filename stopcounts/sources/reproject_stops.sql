SELECT gtfs_dataset_name, snapshot_date, stop_id,
    ((6378137.0 * sqrt(1.361034910008729 - 0.604331488000754 * (0.9933056199770992 * (sin(radians(stop_lat)) / (1 - 0.006694380022900787 * sin(radians(stop_lat)) * sin(radians(stop_lat))) - 6.111035731682451 * ln((1 - 0.08181919104281579 * sin(radians(stop_lat))) / (1 + 0.08181919104281579 * sin(radians(stop_lat))))))) / 0.604331488000754) * sin((0.604331488000754 * radians(stop_lon + 120.0)))) AS x_m,
    (-4000000.0 + 12312698.714888295 - (6378137.0 * sqrt(1.361034910008729 - 0.604331488000754 * (0.9933056199770992 * (sin(radians(stop_lat)) / (1 - 0.006694380022900787 * sin(radians(stop_lat)) * sin(radians(stop_lat))) - 6.111035731682451 * ln((1 - 0.08181919104281579 * sin(radians(stop_lat))) / (1 + 0.08181919104281579 * sin(radians(stop_lat))))))) / 0.604331488000754) * cos((0.604331488000754 * radians(stop_lon + 120.0)))) AS y_m,
    ((6378137.0 * sqrt(1.361034910008729 - 0.604331488000754 * (0.9933056199770992 * (sin(radians(stop_lat)) / (1 - 0.006694380022900787 * sin(radians(stop_lat)) * sin(radians(stop_lat))) - 6.111035731682451 * ln((1 - 0.08181919104281579 * sin(radians(stop_lat))) / (1 + 0.08181919104281579 * sin(radians(stop_lat))))))) / 0.604331488000754) * sin((0.604331488000754 * radians(stop_lon + 120.0)))) / 0.3048006096012192 AS x_ft,
    (-4000000.0 + 12312698.714888295 - (6378137.0 * sqrt(1.361034910008729 - 0.604331488000754 * (0.9933056199770992 * (sin(radians(stop_lat)) / (1 - 0.006694380022900787 * sin(radians(stop_lat)) * sin(radians(stop_lat))) - 6.111035731682451 * ln((1 - 0.08181919104281579 * sin(radians(stop_lat))) / (1 + 0.08181919104281579 * sin(radians(stop_lat))))))) / 0.604331488000754) * cos((0.604331488000754 * radians(stop_lon + 120.0)))) / 0.3048006096012192 AS y_ft
FROM feed_stops
