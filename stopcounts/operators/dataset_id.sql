SELECT dataset_name, upper(substr(sha1(dataset_name), 1, 16)) AS dataset_id FROM ridership_submissions
