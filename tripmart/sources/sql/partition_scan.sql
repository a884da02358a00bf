SELECT * FROM landed_trips WHERE partition_month = '202402'
