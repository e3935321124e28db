-- uses: point_in_time_dataset
SELECT * EXCLUDE (returns, split) FROM point_in_time_dataset
